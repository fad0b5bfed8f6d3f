"""Packing against plain encoding and cutting of the same texts."""

from __future__ import annotations

import random
import struct

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomledger.llm.packing import pack, sequences
from tests.llm.made_up import documents


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = documents(random.Random(1), 150)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).repartition(5)
    pieces = [r.asDict() for r in pack(table, path, length=64, end_id=0).collect()]

    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert [i for p in own for i in struct.unpack(f"<{p['length']}I", p["ids"])] == ids
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {len(ids)}

    by_sequence: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for number, own in by_sequence.items():
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert number == len(by_sequence) - 1 or sum(p["length"] for p in own) == 64
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_sequences_are_padded_to_full_length(spark, tokenizer_dir):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d")], "doc_id long, text string")
    rows = sequences(pack(table, f"{tokenizer_dir}/byte_bpe_50k.json", length=8), length=8, pad_id=7).orderBy("sequence_id").collect()
    assert [len(r.ids) for r in rows] == [32] * len(rows)
    last = rows[-1]
    assert set(struct.unpack("<8I", last.ids)[last.n_tokens:]) <= {7}
    assert sum(r.n_tokens for r in rows) == 4 + 4 + 2


def test_no_documents_give_no_pieces(spark, tokenizer_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
