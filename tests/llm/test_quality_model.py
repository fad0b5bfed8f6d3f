"""The quality classifier on held-out documents."""

from __future__ import annotations

import random
import zlib

from roomledger.llm.quality_model import score_quality, well_written
from tests.llm.made_up import ODD_TEXTS, sentence


def _table(spark, n: int = 900):
    rng = random.Random(10)
    texts, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        words = sentence(rng, 80).split(" ")
        for _ in range(0 if good else rng.randrange(6, 30)):
            words[rng.randrange(len(words))] = rng.choice(["###", "WIN", "$$$ !!!", "&&", words[0]])
        texts.append((i, " ".join(words)))
        labels.append((i, int(good), "clash"))
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, features string")


def test_held_out_documents_are_told_apart(spark):
    documents, labels = _table(spark)
    found = score_quality(documents, labels).join(labels, "doc_id").collect()
    assert len(found) == 900
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held_out = [r for r in found if r.held_out]
    assert sum(r.predicted == r.quality for r in held_out) > 0.93 * len(held_out)


def test_held_out_labels_do_not_matter(spark):
    documents, labels = _table(spark, 300)
    flipped = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - quality, quality) as quality")
    scores = [{r.doc_id: round(r.score, 9) for r in score_quality(documents, x).collect()} for x in (labels, flipped)]
    assert scores[0] == scores[1]


def test_odd_texts_get_scores_and_filtering_keeps_the_columns(spark):
    documents, labels = _table(spark, 300)
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "x")], "doc_id long, text string")
    found = score_quality(documents.union(odd), labels).collect()
    assert len(found) == 301 + len(ODD_TEXTS) and all(r.score == r.score for r in found)
    assert well_written(documents, documents, labels).columns == documents.columns


def test_without_labels_nothing_is_rejected(spark):
    documents, labels = _table(spark, 30)
    assert {r.score for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}
    assert score_quality(documents.limit(0), labels).count() == 0
    only_good = labels.where("quality = 1")
    assert all(r.score >= 0.5 for r in score_quality(documents, only_good).collect())
