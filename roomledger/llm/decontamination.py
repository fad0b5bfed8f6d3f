"""Passages of benchmark items inside documents, by a prefix-filtered join of word shingles.

An item's windows are its runs of ``WINDOW_WORDS`` words.  A document holds a window only if it holds each of the
window's three-word shingles, so it is enough to look for one of them: the rarest in the documents.  The steps are

1. count how often each shingle of the benchmark occurs in all documents,
2. give each window its rarest shingle and the shingle's place in it,
3. look that shingle up in the documents, and equi-join the places found with the windows,
4. rule out places where the window would reach past the document, and compare the words themselves.

While documents are read, a bitmap of fixed size tells which shingles can matter; it may let others through, which
the join then drops, but never misses one.  So nothing that is sent to the tasks grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch, narrow_to
from roomledger.llm.words import texts, window_hashes, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BITMAP_BITS = 1 << 24
_ROWS = 256

# A word is a run of digits, letters A-Z in lower case, and characters beyond ASCII; all else separates words.
_SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_TO_SPACE).split()


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, windows, shingles = [], [], []
        for item_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
            found = words(text)
            for at in range(max(1, len(found) - WINDOW_WORDS + 1) if found else 0):
                window = found[at:at + WINDOW_WORDS]
                ids.append(item_id)
                windows.append(window)
                shingles.append(window_hashes(word_hashes(window), SHINGLE_WORDS).view(np.int64))
        yield pa.record_batch([pa.array(ids, pa.string()), pa.array(windows, pa.list_(pa.binary())),
                               pa.array(shingles, pa.list_(pa.int64()))], ["item_id", "words", "shingles"])


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """Which values the shingles of the one column take modulo ``BITMAP_BITS``."""
    lanes = (shingles.groupBy(F.expr(f"pmod(shingle, {BITMAP_BITS}) div 32").alias("lane"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(shingle, 32)))")).alias("bits")))
    out = np.zeros(BITMAP_BITS // 32, np.uint32)
    for lane, bits in lanes.toLocalIterator():  # one row per lane at most, whatever the benchmark's size
        out[lane] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little")


def _found(hashes: np.ndarray, size: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the shingles of ``size`` words that the bitmap lets through."""
    if len(hashes) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    shingles = window_hashes(hashes, size)
    places = np.flatnonzero(bitmap[shingles & np.uint64(BITMAP_BITS - 1)])
    return places, shingles[places].view(np.int64)


def _counter(bitmap, sizes: list[int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                found = [_found(h, size, bitmap.value)[1]
                         for h in (word_hashes(words(t)) for t in texts(batch.column(0).slice(at, _ROWS))) for size in sizes]
                values, counts = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
                yield pa.record_batch([pa.array(values, pa.int64()), pa.array(counts, pa.int64())], ["shingle", "n"])
    return count


def _finder(bitmap, sizes: list[int]):
    place = pa.struct({"shingle": pa.int64(), "at": pa.int64(), "before": pa.int64(), "around": pa.list_(pa.binary())})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                counts, places = [], []
                for text in texts(part.column(1)):
                    found = words(text)
                    hashes = word_hashes(found)
                    counts.append(len(found))
                    here = []
                    for size in sizes:
                        for at, shingle in zip(*(x.tolist() for x in _found(hashes, size, bitmap.value)), strict=True):
                            first = max(0, at - WINDOW_WORDS + 1)
                            here.append({"shingle": shingle, "at": at, "before": at - first,
                                         "around": found[first:at + WINDOW_WORDS]})
                    places.append(here)
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                yield pa.record_batch([rows, part.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))],
                                      ["row", "doc_id", "n_words", "places"])
    return find


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The documents ``(row, doc_id, n_words)`` and the passages found in them ``(row, item_id, first, after)``.

    ``row`` numbers the rows of ``documents(doc_id, text, ...)``; a passage covers the words from ``first`` up to but
    not including ``after``.  Items ``(item_id, text, ...)`` of fewer than ten words are one window of their length.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    windows = scratch.write(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
        .mapInArrow(_item_windows, "item_id string, words array<binary>, shingles array<long>"), "windows")
    sizes = [r.n for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()]

    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    wanted = spark.sparkContext.broadcast(_bitmap(shingles))
    counts = (documents.select("text").mapInArrow(_counter(wanted, sizes), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).join(shingles, "shingle", "left_semi"))
    texts_ = windows.groupBy("words").agg(F.first("shingles").alias("shingles"))
    rarest = (texts_.select("words", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle")
              .groupBy("words").agg(F.min_by(F.struct("shingle", "offset"), F.struct("n", "shingle", "offset")).alias("key"))
              .select("words", "key.*"))
    rarest = scratch.write(rarest, "rarest")

    keys = spark.sparkContext.broadcast(_bitmap(rarest.select("shingle")))
    read = scratch.write(documents.select("doc_id", "text").mapInArrow(
        _finder(keys, sizes), "row long, doc_id long, n_words long, "
        "places array<struct<shingle: long, at: long, before: long, around: array<binary>>>"), "documents")
    places = read.where(F.size("places") > 0).select("row", "n_words", F.inline("places"))
    first, size = F.col("at") - F.col("offset"), F.size("words")
    same = F.slice("around", (F.col("before") - F.col("offset") + 1).cast("int"), size) == F.col("words")
    found = (places.join(rarest, "shingle").where((first >= 0) & (first + size <= F.col("n_words")))
             .where(F.when(F.col("before") >= F.col("offset"), same).otherwise(False))
             .select("row", "words", first.alias("first"), (first + size).alias("after")))
    passages = found.join(windows.select("item_id", "words").distinct(), "words").select("row", "item_id", "first", "after")
    return read.select("row", "doc_id", "n_words"), scratch.write(passages, "passages")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each row of ``documents``.

    ``n_hit`` counts the words inside any passage, ``item_ids`` lists the items as sorted strings.  Null and empty
    texts have no words and hold nothing, as items and as documents.  An item without item_id marks words but is not
    listed; repeated items count once.  Rows that share a doc_id are judged each by itself.
    """
    rows, passages = find_benchmark_text(documents, benchmark, Scratch(documents.sparkSession, "decontamination"))
    before = Window.partitionBy("row").orderBy("first", "after").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("after") - F.greatest("first", F.coalesce(F.max("after").over(before), F.lit(0))))
    hits = (passages.select("row", "first", "after").distinct().withColumn("new", covered)
            .groupBy("row").agg(F.sum("new").alias("n_hit")))
    items = (passages.select("row", "item_id").distinct().groupBy("row")
             .agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, "row", "left").join(items, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """The rows and columns of ``documents`` without those that hold a passage of the benchmark.

    Each row is judged by itself, also where rows share a doc_id or have none.
    """
    scratch = scratch or Scratch(documents.sparkSession, "decontamination")
    keyed, key = scratch.write_keyed(documents, "keyed")
    rows, passages = find_benchmark_text(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark, scratch)
    hit = scratch.write(rows.join(passages, "row", "left_semi").select(F.col("doc_id").alias(key)), "contaminated")
    scratch.keep(keyed, hit)
    return narrow_to(keyed, hit, key, keep=False).select(documents.columns)
