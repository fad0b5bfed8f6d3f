"""Text counts against plain counting, and the vote of the rules."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roomledger.llm.quality_rules import good_documents, rate_documents
from tests.llm.made_up import documents, sentence


def _plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_counts_equal_plain_counting(spark):
    rng = random.Random(7)
    rows = documents(rng, 80)
    for i in range(40):  # repeated lines and passages
        parts = [sentence(rng, rng.randrange(1, 12)) for _ in range(4)]
        rows.append((100_000 + i, rng.choice(["\n", " ", "\n\n"]).join(rng.choice(parts) for _ in range(12))))
    found = {r.doc_id: r for r in rate_documents(spark.createDataFrame(rows, "doc_id long, text string").withColumn("stats", F.lit(1))).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        counts = _plain_counts(text)
        assert {k: found[doc_id].stats[k] for k in counts} == counts, repr(text)
        failed = counts["n_words"] < 10 or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        assert found[doc_id].base_failed == failed and not (failed and found[doc_id].kept)


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."


def test_the_vote_parts_junk_from_prose(spark):
    rng = random.Random(8)
    good = [(i, _prose(rng, 60)) for i in range(300)]
    junk = [(i, " ".join(rng.choice(["$$$", "BUY NOW", "***", "|| >>", "CLICK", "%%", _prose(rng, 1)]) for _ in range(60))) for i in range(300, 360)]
    table = spark.createDataFrame(good + junk, "doc_id long, text string").withColumn("good", F.lit("clash"))
    kept = good_documents(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_clean_documents_alone_are_all_kept(spark):
    rng = random.Random(9)
    table = spark.createDataFrame([(i, _prose(rng, 40)) for i in range(50)], "doc_id long, text string")
    assert good_documents(table).count() == 50
    assert good_documents(table.limit(0)).count() == 0
    assert rate_documents(table.limit(0)).count() == 0
