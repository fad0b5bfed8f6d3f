"""Repeated passages against a plain count of all windows, on made-up texts."""

import random
from collections import Counter

from roomledger.llm.repeated_passages import WINDOW_WORDS, cut_repeated_passages
from tests.llm.made_up import ODD_TEXTS, sentence

SCHEMA = "doc_id long, text string, n_words string"


def plainly_cut(texts):
    rows = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(r[i:i + WINDOW_WORDS]) for r in rows for i in range(len(r) - WINDOW_WORDS + 1))
    for row in rows:
        gone = set()
        for i in range(len(row) - WINDOW_WORDS + 1):
            if windows[tuple(row[i:i + WINDOW_WORDS])] > 1:
                gone.update(range(i, i + WINDOW_WORDS))
        yield len(row), len(gone), b" ".join(w for i, w in enumerate(row) if i not in gone).decode()


def made_up_texts(rng):
    passages = [sentence(rng, n) for n in (34, 35, 36, 60, 200)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        parts = [sentence(rng, rng.randrange(0, 60)) for _ in range(rng.randrange(1, 4))]
        if rng.random() < 0.6:
            words = rng.choice(passages).split(" ")
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "other"
            parts.insert(rng.randrange(len(parts) + 1), " ".join(words))
        texts.append("\n".join(parts))
    return texts + [texts[-1]] * 3 + ["tick tock " * 60, "tick tock " * 18]


def compared(spark, texts, **options):
    ids = list(range(len(texts)))
    documents = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(texts))), SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in cut_repeated_passages(documents, **options).collect()}
    assert found == dict(zip(ids, plainly_cut(texts), strict=True))
    return found


def test_cuts_what_a_plain_count_finds(spark):
    found = compared(spark, made_up_texts(random.Random(5)))
    assert sum(removed for _, removed, _ in found.values()) > 1000


def test_crowded_prefixes_are_split_with_the_same_result(spark):
    compared(spark, made_up_texts(random.Random(6)), group_suffixes=8)


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(spark):
    text = sentence(random.Random(7), 40)
    rows = cut_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, "short text"), (None, None)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in rows) == [
        (0, 0, 0, ""), (0, 2, 0, "short text"), (1, 40, 40, ""), (1, 40, 40, "")]


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
