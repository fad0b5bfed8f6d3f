"""Token files: what is read back equals plain encoding."""

from __future__ import annotations

import io
import random
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from roomledger.llm.token_files import BLOCK_IDS, TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from tests.llm.made_up import documents


def test_files_hold_every_document_in_order(spark, scratch, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = documents(random.Random(5), 200)
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int").repartition(7)
    found = sorted(read_token_files(write_token_files(table, scratch, path, end_id=2)).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, sorted(rows), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids))) == (doc_id, start, ids)
        start += len(ids)


def test_documents_may_span_blocks_and_blocks_are_read_alone():
    rng = random.Random(6)
    documents_ = [struct.pack(f"<{n}I", *(rng.randrange(2**32) for _ in range(n))) for n in (3, 0, 2 * BLOCK_IDS + 5, 1, BLOCK_IDS)]
    sink = io.BytesIO()
    sink.close, data = lambda: None, None
    writer = TokenFileWriter(sink)
    writer.add(pa.array([1, 2, None, 4, 4], pa.int64()), documents_)
    writer.close()
    data = sink.getvalue()
    reader = TokenFileReader(pa.BufferReader(data))
    assert list(reader.documents()) == list(zip([1, 2, None, 4, 4], documents_, strict=True))
    assert reader.block(1) == b"".join(documents_)[BLOCK_IDS * 4:BLOCK_IDS * 8]


def test_no_documents_give_no_files(spark, scratch, tokenizer_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(empty, scratch, f"{tokenizer_dir}/word_bpe_49k.json", 2)).count() == 0
