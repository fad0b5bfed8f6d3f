"""Benchmark passages against looking for every window at every place."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from roomledger.llm.decontamination import benchmark_overlap, without_benchmark_text
from tests.llm.made_up import ODD_TEXTS, documents, sentence


def _words(text: str | None) -> list[str]:
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _expected(text: str | None, items: list[tuple[str | None, list[str]]]) -> tuple:
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item_id)
    return len(words), len(hit), sorted(found - {None}), bool(hit)


def test_overlap_equals_that_of_all_windows(spark):
    rng = random.Random(13)
    items = [(f"i{k}", sentence(rng, rng.choice([1, 2, 3, 9, 10, 11, 25, 60]))) for k in range(40)]
    items += [(f"odd{k}", t) for k, t in enumerate(ODD_TEXTS)] + [("i3", items[3][1]), (None, sentence(rng, 15)), ("flat", "la " * 14)]
    rows = documents(rng, 60)
    for k in range(120):  # passages of items, whole or cut, in other punctuation
        words = re.split(r"\s+", rng.choice(items)[1] or "x")
        at, n = rng.randrange(len(words)), rng.randrange(1, 40)
        passage = rng.choice([" ", ", ", "\n", " - "]).join(words[max(0, at - n):at + n])
        rows.append((50_000 + k, f"{sentence(rng, rng.randrange(0, 20))} {passage.upper() if rng.random() < 0.3 else passage} {sentence(rng, rng.randrange(0, 9))}"))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash")).repartition(5)
    benchmark = spark.createDataFrame(items, "item_id string, text string").withColumn("words", F.lit(1))
    found = {r.doc_id: r for r in benchmark_overlap(table, benchmark).collect()}
    assert len(found) == len(rows)
    windows = [(i, _words(t)) for i, t in items]
    for doc_id, text in rows:
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == _expected(text, windows), repr(text)

    left = without_benchmark_text(table, benchmark)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in rows if not found[i].contaminated}


def test_rows_are_removed_by_themselves(spark):
    rows = [(None, "see a b c"), (None, "clean"), (1, "a b c"), (1, "clean too"), (2, "a b")]
    items = spark.createDataFrame([("x", "a b c")], "item_id string, text string")
    left = without_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit(7)), items)
    assert left.columns == ["doc_id", "text", "row_key"]
    assert sorted(r.text for r in left.collect()) == ["a b", "clean", "clean too"]


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b c"), (1, "z")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    assert [r.n_hit for r in benchmark_overlap(some, items).orderBy("n_hit").collect()] == [0, 2]
    assert [r.n_hit for r in benchmark_overlap(some, items.limit(0)).collect()] == [0, 0]
    assert benchmark_overlap(some.limit(0), items).count() == 0
    assert without_benchmark_text(some, items.limit(0)).count() == 2


def test_benchmark_without_words_and_plans_that_are_fixed_beforehand(spark):
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert [r.n_hit for r in benchmark_overlap(some, spark.createDataFrame([("x", "...")], "item_id string, text string")).collect()] == [0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
