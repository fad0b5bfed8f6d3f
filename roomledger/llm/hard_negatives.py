"""Hard negatives: for an anchor and a row like it, the most similar rows of other labels that are not too similar.

All anchors are compared with all rows, in blocks.  Rows lie in files of some thousand vectors together with a summary:
each vector is cut into segments, and a segment is known by its mean and its deviation from it.  The product of two
segments lies within the product of their deviations around the product of their means (times the length), so coarse
segments first, then finer ones, tell which rows of a block can still matter to which anchors of another.  Only these
are scored exactly.

A task takes one block of anchors and a slice of the files, and keeps the best rows found so far; they raise the bar for
the files that follow.  The tasks' best rows are then merged per anchor.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.shared_files import create_file, open_file

FILE_ROWS = 8192
BLOCK_ANCHORS = 1024
SLICE_FILES = 512
SEGMENTS = (2, 8, 32)
_EXACT = 2.0**53
_NONE = np.iinfo(np.int64).min


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean, scaled so that products of means add up to products of segments, and its deviation."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    lengths, vectors = np.diff(edges), vectors.astype(np.float64)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    spread = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1)
    return (means * np.sqrt(lengths)).astype(np.float32), np.sqrt(spread).astype(np.float32)


class Block:
    """Rows of one file: their keys, ids, labels, vectors and summaries; ``targets`` are scores to look below."""

    FIELDS = ("key", "vec_id", "label", "vector")

    def __init__(self, columns: dict[str, np.ndarray]):
        self.columns = columns
        self.vectors = columns["vector"].astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.summaries = [(columns[f"mean{s}"], columns[f"deviation{s}"]) for s in SEGMENTS]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]


def packed(columns: dict[str, np.ndarray]) -> bytes:
    """A block's bytes, with vectors in the smallest type that holds them and the summaries of their segments."""
    vectors = columns["vector"]
    small = np.result_type(*map(np.min_scalar_type, (vectors.min(initial=-1), vectors.max(initial=0))))
    columns = columns | {"vector": vectors.astype(small)}
    for segments in SEGMENTS:
        columns[f"mean{segments}"], columns[f"deviation{segments}"] = summary(vectors, segments)
    np.savez(out := io.BytesIO(), **columns)
    return out.getvalue()


def load(file: str) -> Block:
    with open_file(file) as stream:
        return Block(dict(np.load(io.BytesIO(stream.read()))))


def scores(anchors: Block, rows: Block, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact products of those anchors and rows that may lie between ``low`` and ``high`` of the anchor.

    ``wanted`` says which pairs count at all.  Returns the anchors' and rows' places and their matrix of scores, in
    which pairs that don't count, or were ruled out, have the smallest long.
    """
    a, r = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    wanted = wanted[np.ix_(a, r)]
    for (mean_a, deviation_a), (mean_r, deviation_r) in zip(anchors.summaries, rows.summaries, strict=True):
        middle = mean_a[a] @ mean_r[r].T
        reach = deviation_a[a] @ deviation_r[r].T + 1e-5 * np.outer(anchors.norms[a], rows.norms[r]).astype(np.float32)
        wanted &= (middle + reach >= low[a, None]) & (middle - reach <= high[a, None])
        keep_a, keep_r = wanted.any(axis=1), wanted.any(axis=0)
        a, r, wanted = a[keep_a], r[keep_r], wanted[np.ix_(keep_a, keep_r)]
    if not wanted.size:
        return a, r, np.empty((len(a), len(r)), np.int64)
    if anchors.norms[a].max() * rows.norms[r].max() < _EXACT:
        found = (anchors.vectors[a] @ rows.vectors[r].T).astype(np.int64)
    else:
        found = anchors["vector"][a].astype(np.int64) @ rows["vector"][r].astype(np.int64).T
    return a, r, np.where(wanted, found, _NONE)


class Best:
    """The first ``size`` rows of each line: higher scores first, then smaller ids."""

    def __init__(self, lines: int, size: int):
        self.size = size
        self.scores, self.ids = np.full((lines, size), _NONE), np.full((lines, size), np.iinfo(np.int64).max)

    def add(self, lines: np.ndarray, matrix: np.ndarray, ids: np.ndarray) -> None:
        """Take rows with ascending ``ids`` into account; the smallest long marks those that don't count."""
        matrix, at = matrix.copy(), np.arange(len(lines))
        for _ in range(min(self.size, matrix.shape[1])):
            first = matrix.argmax(axis=1)  # the smallest id among equal scores
            value = matrix[at, first]
            if (value == _NONE).all():
                break
            matrix[at, first] = _NONE
            new = np.concatenate([self.scores[lines], value[:, None]], axis=1), np.concatenate([self.ids[lines], ids[first][:, None]], axis=1)
            order = np.lexsort((new[1], -np.maximum(new[0], -np.iinfo(np.int64).max)), axis=1)[:, :self.size]
            self.scores[lines], self.ids[lines] = (np.take_along_axis(x, order, axis=1) for x in new)

    def rows(self, names: list[str], *keys: np.ndarray) -> pa.RecordBatch:
        line, rank = np.nonzero(self.scores != _NONE)
        return pa.record_batch([*(pa.array(k[line]) for k in keys), pa.array(self.scores[line, rank]), pa.array(self.ids[line, rank])], names)


def _matrix(column: pa.Array, fill: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.full((len(lengths), max(1, lengths.max(initial=0))), fill, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _writer(folder: str, size: int, every: int) -> Callable:
    """Writes rows to files of up to ``size`` rows and lists them, with the rows whose id ``every`` divides."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, count = TaskContext.get().partitionId() << 40, [], 0

        def listed() -> pa.RecordBatch:
            nonlocal key
            table = pa.Table.from_batches(held).combine_chunks().sort_by("vec_id")
            if "key" not in table.column_names:
                table = table.append_column("key", pa.array(np.arange(key, key + len(table))))
                key += len(table)
            columns = {n: table[n].to_numpy() for n in table.column_names if n not in ("vector", "targets")}
            columns["vector"] = _matrix(table["vector"].combine_chunks(), 0)
            if "targets" in table.column_names:
                columns["targets"] = _matrix(table["targets"].combine_chunks(), -1)  # nothing lies below a negative target
            name, stream = create_file(folder, ".vectors")
            with stream:
                stream.write(packed(columns))
            picked = table.take(np.flatnonzero(columns["vec_id"] % every == 0)) if every else table.slice(0, 0)
            picked = pa.StructArray.from_arrays([picked[n].combine_chunks() for n in Block.FIELDS], list(Block.FIELDS))
            return pa.record_batch([[name], pa.ListArray.from_arrays([0, len(picked)], picked)], ["file", "anchors"])

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                if count + part.num_rows > size:
                    yield listed()
                    held, count = [], 0
                held.append(part)
                count += part.num_rows
        if count:
            yield listed()
    return write


_ROW = "key: bigint, vec_id: bigint, label: bigint, vector: array<bigint>"
_LISTED = f"file string, anchors array<struct<{_ROW}>>"


def _nearest(size: int) -> Callable:
    """Per anchor the most similar rows of its own label."""
    def search(anchors: Block, files: Iterator[Block]) -> pa.RecordBatch:
        best = Best(len(anchors["key"]), size)
        for rows in files:
            wanted = (anchors["label"][:, None] == rows["label"]) & (anchors["key"][:, None] != rows["key"])
            a, r, found = scores(anchors, rows, wanted, best.scores[:, -1], np.full(len(best.scores), np.inf))
            best.add(a, found, rows["vec_id"][r])
        return best.rows(["key", "score", "vec_id"], anchors["key"])
    return search


def _percent(percent: int, values: np.ndarray) -> np.ndarray:
    """Rounded down, without leaving the range of a long on the way."""
    return values // 100 * percent + values % 100 * percent // 100


def _below(size: int, low_percent: int, high_percent: int) -> Callable:
    """Per anchor and target the most similar rows of other labels within the given shares of the target."""
    def search(anchors: Block, files: Iterator[Block]) -> pa.RecordBatch:
        targets = anchors["targets"]
        low, high = -_percent(low_percent, -targets), _percent(high_percent, targets)
        best = [Best(len(targets), size) for _ in range(targets.shape[1])]
        for rows in files:
            bar = np.stack([np.maximum(low[:, i], x.scores[:, -1]) for i, x in enumerate(best)], axis=1)
            a, r, found = scores(anchors, rows, anchors["label"][:, None] != rows["label"], bar.min(axis=1), high.max(axis=1))
            for i, x in enumerate(best):
                x.add(a, np.where((found >= low[a, i, None]) & (found <= high[a, i, None]), found, _NONE), rows["vec_id"][r])
        parts = [x.rows(["key", "target", "score", "vec_id"], anchors["key"], targets[:, i]) for i, x in enumerate(best)]
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if any(p.num_rows for p in parts) else parts[0]
    return search


def _in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search`` for each anchor file over slices of the row files."""
    blocks, files = anchors.count(), rows.count()
    slices = max(1, -(-files // SLICE_FILES), min(files, -(-2 * anchors.sparkSession.sparkContext.defaultParallelism // max(1, blocks))))
    listed = (rows.select("file", F.ntile(slices).over(Window.orderBy("file")).alias("slice"))  # names only, one per file
              .groupBy("slice").agg(F.collect_list("file").alias("files")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, files in zip(batch.column("block").to_pylist(), batch.column("files").to_pylist(), strict=True):
                yield search(load(block), map(load, files))

    # Every anchor is a stated query against all rows; what meets here are names of files, not rows.
    pairs = anchors.select(F.col("file").alias("block")).crossJoin(listed)
    return pairs.repartitionByRange(max(1, blocks * slices), "block", "slice").mapInArrow(run, schema)


def mine_hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``rows(vec_id, label, vector)``.

    ``vector`` holds integers and a score is the inner product of two vectors.  Anchors are the rows whose vec_id
    ``every`` divides.  An anchor's positives are its most similar other rows of the same label; for each positive, its
    negatives are the most similar rows of other labels that score at least ``low_percent`` and at most
    ``high_percent`` of the positive.  Equal scores are ordered by vec_id.

    Rows without label or vector take no part, nor do those whose vector misses an entry.  Shorter vectors count as
    filled with zeros.  Rows without vec_id come last among equals and are no anchors.  Repeated rows count each: a copy
    of an anchor is a positive of it, and an anchor that occurs twice is mined twice.  Scores must fit a long.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    nameless = np.iinfo(np.int64).max - 1
    rows = (rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
            .select(F.coalesce(F.col("vec_id").cast("long"), F.lit(nameless)).alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("vector").cast("array<long>").alias("vector")))
    listed = scratch.write(rows.mapInArrow(_writer(f"{scratch.root}/rows", FILE_ROWS, every), _LISTED), "row-files")
    anchors = listed.select(F.inline("anchors")).where(F.col("vec_id") != nameless)
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    first = scratch.write(anchors.repartition(blocks).mapInArrow(_writer(f"{scratch.root}/anchors", 2 * BLOCK_ANCHORS, 0), _LISTED), "anchor-files")

    def top(found: DataFrame, size: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

    near = scratch.write(top(_in_blocks(first, listed, _nearest(positives), "key long, score long, vec_id long"), positives, "key"), "positives")
    targets = near.groupBy("key").agg(F.sort_array(F.collect_set("score")).alias("targets"))
    again = scratch.write(anchors.join(targets, "key").repartition(blocks).mapInArrow(
        _writer(f"{scratch.root}/targets", 2 * BLOCK_ANCHORS, 0), _LISTED), "target-files")
    hard = top(_in_blocks(again, listed, _below(negatives, low_percent, high_percent), "key long, target long, score long, vec_id long"),
               negatives, "key", "target")

    def named(column: str):
        return F.when(F.col(column) != nameless, F.col(column)).alias(column)

    found = near.select("key", F.col("score").alias("target"), F.col("vec_id").alias("positive_id"))
    hard = hard.select("key", "target", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return (found.join(hard, ["key", "target"]).join(anchors.select("key", F.col("vec_id").alias("anchor_id")), "key")
            .select("anchor_id", named("positive_id"), "rank", named("negative_id"), F.col("target").alias("positive_score"), "negative_score"))
