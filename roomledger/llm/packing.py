"""Packing documents into fixed-length training sequences by concatenating and cutting.

The documents' ids form one long stream that is cut every ``length`` ids, so only the very last sequence is padded.
Where a document begins in the stream is known from two prefix sums: one inside each partition, taken while the
partition is encoded and written, and one over the partitions' totals, a table with one row per partition.  Cutting
then needs no further shuffle: each document finds the windows it reaches into and gives one piece to each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.tokens import text_encoder

ID_BYTES = 4
_ROWS = 256


def _encoded(tokenizer_file: str, end_id: int):
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                ids = [x + end for x in text_encoder(tokenizer_file).encode(rows.column(1).to_pylist())]
                starts = []
                for x in ids:
                    starts.append(before)
                    before += len(x) // ID_BYTES
                yield pa.record_batch([rows.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                                       pa.array(starts, pa.int64())], ["doc_id", "ids", "part", "before"])
    return encode


def pack(documents: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, scratch: Scratch | None = None) -> DataFrame:
    """One row per piece of a document of ``documents(doc_id, text, ...)``.

    ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``: the ids (little-endian, unsigned, 32 bits)
    from ``start`` of the document, whose ``doc_tokens`` include the closing ``end_id``, lie at ``offset`` of the
    sequence.  Every id lies in exactly one piece, and the pieces of a sequence leave no gap.

    A null or empty text gives its ``end_id`` alone.  Rows that share a doc_id, or have none, are documents of their
    own.  An empty table gives no pieces.  Other columns are ignored.
    """
    scratch = scratch or Scratch(documents.sparkSession, "packing")
    encoded = scratch.write(
        documents.select("doc_id", F.col("text").cast("string"))
        .mapInArrow(_encoded(tokenizer_file, end_id), "doc_id long, ids binary, part int, before long"), "encoded")
    encoded = encoded.withColumn("doc_tokens", F.expr(f"octet_length(ids) div {ID_BYTES}").cast("long"))
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))
    pieces = placed.withColumn("sequence_id", F.explode(F.expr(
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")))
    begin = F.greatest("first", F.col("sequence_id") * length)
    end = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return (pieces.select("doc_id", (begin - F.col("first")).alias("start"), (end - begin).alias("length"), "doc_tokens",
                          "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"), "ids")
            .withColumn("ids", F.expr(f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))")))


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, ids, n_tokens, piece_lengths)``: the pieces of ``pack`` put together and padded to ``length``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    whole = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
            .select("sequence_id", F.rpad(whole, F.lit(length * ID_BYTES), F.lit(pad_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
                    "n_tokens", F.col("parts.length").alias("piece_lengths")))
