"""Near duplicates against comparing every pair of whole shingle sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from roomledger.llm import near_duplicates as near_duplicates_module
from roomledger.llm.near_duplicates import near_duplicates, shingle_set, without_near_duplicates
from tests.llm.made_up import documents, sentence


def _shingles(text: str | None) -> frozenset:
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = min(5, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else frozenset()


def _components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in sets}


def _near_copy(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    rows = documents(rng, 60)
    next_id = 10_000
    for _ in range(25):  # groups of copies, near copies around the threshold, and chains of them
        text = sentence(rng, rng.choice([4, 5, 6, 12, 40, 150]))
        for _ in range(rng.choice([2, 3, 8])):
            rows.append((next_id := next_id + rng.randrange(1, 9), rng.choice([text, text.upper() if text.isascii() else text, text + " "])))
            text = _near_copy(rng, text, rng.choice([0, 1, 1, 2, 3]))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("clash")).repartition(6)
    found = {r.doc_id: r for r in near_duplicates(table).collect()}
    expected = _components(rows)
    assert len(found) == len(rows) == len(expected)
    for doc_id, text in rows:
        row = found[doc_id]
        assert (row.n_shingles, row.component_id, row.kept) == (len(_shingles(text)), expected[doc_id], expected[doc_id] == doc_id)

    left = without_near_duplicates(table)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {i for i, c in expected.items() if i == c}


def test_large_groups_of_near_copies(spark):
    rng = random.Random(4)
    close, loose = sentence(rng, 80), sentence(rng, 90)  # copies that are all linked, and some of which are not
    rows = [(i, _near_copy(rng, close, 1)) for i in range(1500)] + [(i, _near_copy(rng, loose, 2)) for i in range(1500, 2000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = dict.fromkeys(range(1500), 0) | _components(rows[1500:])
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_rows_without_id_are_kept_and_an_empty_table_stays_empty(spark):
    table = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f")],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(table).collect()) == [
        (0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True)]
    assert [r.doc_id for r in without_near_duplicates(table).collect()] == [5]
    assert without_near_duplicates(table.where("doc_id is null")).count() == 1
    assert near_duplicates(table.limit(0)).count() == 0


def test_pages_of_one_template_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_MEMBERS", 16)
    rng, template = random.Random(4), [f"word{i}" for i in range(120)]
    pages = []
    for i in range(150):  # two pages share about 0.7 of their shingles, some pairs just enough to be linked
        own, at = rng.randrange(8, 16), rng.randrange(0, 100)
        pages.append((i, " ".join(template[:at] + [f"page{i}_{k}" for k in range(own)] + template[at + own:])))
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(pages, "doc_id long, text string")).collect()}
    sets = [set(shingle_set(text.encode()).tolist()) for _, text in pages]
    component = list(range(len(pages)))
    for a in range(len(pages)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert len(set(component)) > 1 and found == dict(enumerate(component))
