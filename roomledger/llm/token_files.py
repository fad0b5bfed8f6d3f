"""Token ids in compact binary files: byte planes of fixed-size id blocks, compressed one by one.

Layout of a file::

    for each block of BLOCK_IDS ids (the last may be shorter):
        4 planes; plane k holds byte k of every id of the block, compressed with zstandard
    the documents' ids and token counts, as a compressed Arrow stream
    the index: JSON with the position of the documents and, per block, its position and the planes' sizes
    the index's length as 8 little-endian bytes

Ids of small vocabularies leave the upper planes constant, which costs a few bytes a block, and the lower planes
compress better apart than interleaved.  The index lets a reader fetch any run of ids by reading only its blocks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.shared_files import create_file, open_file
from roomledger.llm.tokens import text_encoder

BLOCK_IDS = 1 << 16
ID_BYTES = 4
_ROWS = 256
_BATCH_BYTES = 8 << 20


class TokenFileWriter:
    def __init__(self, stream):
        self._stream, self._at = stream, 0
        self._pending = bytearray()
        self._blocks: list[list[int]] = []
        self._documents: list[pa.RecordBatch] = []
        self._compressor = zstandard.ZstdCompressor(level=3)
        self.n_ids = 0

    def _put(self, data: bytes) -> int:
        self._stream.write(packed := self._compressor.compress(data))
        self._at += len(packed)
        return len(packed)

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T
        self._blocks.append([self._at, *[self._put(plane.tobytes()) for plane in planes]])

    def add(self, doc_ids: pa.Array, ids: list[bytes]) -> None:
        counts = [len(x) // ID_BYTES for x in ids]
        self._documents.append(pa.record_batch([doc_ids, pa.array(counts, pa.int64())], ["doc_id", "n_tokens"]))
        self.n_ids += sum(counts)
        size = BLOCK_IDS * ID_BYTES
        for x in ids:
            self._pending += x
            whole = len(self._pending) // size * size
            for at in range(0, whole, size):
                self._block(bytes(self._pending[at:at + size]))
            del self._pending[:whole]

    def close(self) -> None:
        if self._pending:
            self._block(bytes(self._pending))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})) as stream:
            for batch in self._documents:
                stream.write_batch(batch)
        documents = [self._at, self._put(sink.getvalue().to_pybytes())]
        index = json.dumps({"documents": documents, "blocks": self._blocks}).encode()
        self._stream.write(index + len(index).to_bytes(8, "little"))
        self._stream.close()


class TokenFileReader:
    def __init__(self, file):
        self._file = file
        end = file.size() - 8
        length = int.from_bytes(file.read_at(8, end), "little")
        self._index = json.loads(file.read_at(length, end - length))

    def _get(self, at: int, size: int) -> bytes:
        return zstandard.decompress(self._file.read_at(size, at))

    def block(self, number: int) -> bytes:
        """The ids of one block."""
        at, *sizes = self._index["blocks"][number]
        planes = []
        for size in sizes:
            planes.append(np.frombuffer(self._get(at, size), np.uint8))
            at += size
        return np.stack(planes, axis=1).tobytes()

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """Each document's id and token ids, in the order they were written."""
        held, at, block = b"", 0, 0
        for batch in pa.ipc.open_stream(self._get(*self._index["documents"])):
            for doc_id, n_tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                size = n_tokens * ID_BYTES
                if len(held) - at < size:
                    parts, have = [held[at:]], len(held) - at
                    while have < size:
                        parts.append(self.block(block))
                        have += len(parts[-1])
                        block += 1
                    held, at = b"".join(parts), 0
                yield doc_id, held[at:at + size]
                at += size


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``documents(doc_id, text, ...)`` in ascending doc_id order into files under ``folder``.

    Returns the table of files ``(file, shard, n_ids)``; ``shard`` orders them.  A null or empty text gives ``end_id``
    alone.  Rows without doc_id come first; rows that share one follow each other in the order of their texts.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = name = None
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                if writer is None:
                    name, stream = create_file(folder, ".tokens")
                    writer = TokenFileWriter(stream)
                writer.add(rows.column(0), [x + end for x in text_encoder(tokenizer_file).encode(rows.column(1).to_pylist())])
        if writer is not None:
            writer.close()
            yield pa.record_batch([[name], pa.array([TaskContext.get().partitionId()], pa.int32()),
                                   pa.array([writer.n_ids], pa.int64())], ["file", "shard", "n_ids"])

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return Scratch(documents.sparkSession, "token-files").write(
        ordered.mapInArrow(write, "file string, shard int, n_ids long"), "files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files; ``start`` counts the ids of all documents before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list) -> pa.RecordBatch:
            doc_ids, starts, ids = zip(*rows, strict=True)
            return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                                   ["doc_id", "start", "ids"])

        for listed in batches:
            for file, start in zip(*(c.to_pylist() for c in listed.columns), strict=True):
                rows, size = [], 0
                with open_file(file) as stream:
                    for doc_id, ids in TokenFileReader(stream).documents():
                        rows.append((doc_id, start, ids))
                        start += len(ids) // ID_BYTES
                        size += len(ids)
                        if size > _BATCH_BYTES:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    placed = files.select("file", before.alias("start"))
    return placed.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, ids binary")
