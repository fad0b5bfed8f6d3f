"""Removal of long passages that occur more than once, by suffix trees over groups of suffixes that fit in memory.

A *window* is a run of ``WINDOW_WORDS`` consecutive words.  Suffixes are not taken at every word but at *anchors*: the
place in each window whose next ``PREFIX_WORDS`` words hash lowest.  Equal windows have their anchor at the same word,
so two suffixes that start at anchors, extended to the left, show every repeated window.  The steps are

1. count in all texts how many suffixes start with the same words, and forget those that are alone,
2. deal the others into groups by these words.  Where too many suffixes share them, the prefix grows to the whole
   window, whose number of occurrences then is the answer,
3. sort each group's suffixes, which gives its suffix tree: suffixes below a node of depth d stand together and share
   d words.  A node is a repeat where ``WINDOW_WORDS - d`` words to the left of its suffixes agree as well,
4. cut the words that lie in repeated windows out of the texts.

Texts stay in the files they were first written to; each step reads them there, and only prefixes, suffixes of repeated
ones and verdicts are shuffled.  What one file has several times is sent once, so a passage found in a third of all
documents costs a row per file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.shared_files import open_file
from roomledger.llm.words import mixed, texts, window_hashes, word_hashes

WINDOW_WORDS = 35
PREFIX_WORDS = 8
GROUP_SUFFIXES = 50_000
_STARTS = WINDOW_WORDS - PREFIX_WORDS + 1
_ROWS = 512
_PLACE_BITS = np.uint64(24)
_PLACE_MASK = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _documents(file: str) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """A written file's rows and their words, some hundred at a time."""
    with open_file(file) as stream:
        for batch in pq.ParquetFile(stream).iter_batches(_ROWS, columns=["doc_id", "text"]):
            yield batch, [(text or b"").split() for text in texts(batch.column(1))]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - size + span], values[size - span:]) if size > span else values


def anchored_runs(lengths: list[int], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last, prefix)`` for each run of windows that share an anchor.

    ``hashes`` are the words of texts of the given ``lengths``, one after the other; no window reaches past its text.
    """
    ends = np.cumsum(lengths)
    if len(hashes) < WINDOW_WORDS:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    prefixes = window_hashes(hashes, PREFIX_WORDS)
    places = np.arange(len(prefixes), dtype=np.uint64) & _PLACE_MASK
    lowest = _lowest(prefixes & ~_PLACE_MASK | places, _STARTS)
    windows = np.arange(len(lowest))
    anchors = windows + ((lowest - windows.astype(np.uint64)) & _PLACE_MASK).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    inside = windows + WINDOW_WORDS <= ends[text[:len(windows)]]
    windows, anchors, text = windows[inside], anchors[inside], text[:len(inside)][inside]
    new = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(new[1:], len(windows)) - 1 if len(new) else new
    return anchors[new], windows[new], windows[last], prefixes[anchors[new]]


def _counter(files: list[str]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                found = []
                for _, words in _documents(files[number]):
                    found.append(anchored_runs([len(w) for w in words], word_hashes([w for row in words for w in row]))[3])
                prefixes, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(prefixes), number, np.int32)), pa.array(prefixes.view(np.int64)),
                                       pa.array(counts, pa.int64())], ["file", "prefix", "n"])
    return count


class _Occurrences:
    """Rows of one kind, each sent once with all its places in the file."""

    def __init__(self) -> None:
        self._keys: list[np.ndarray] = []
        self._places: list[np.ndarray] = []
        self._rest: list[np.ndarray] = []

    def add(self, keys: np.ndarray, places: np.ndarray, *rest: np.ndarray) -> None:
        self._keys.append(keys)
        self._places.append(places)
        self._rest.append(np.stack(rest, axis=1) if rest else np.empty((len(keys), 0), np.uint32))

    def rows(self) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """The different keys, the places of each as 64-bit integers, and what else the first of each came with."""
        if not self._keys:
            return np.empty(0, np.uint64), [], np.empty((0, 0), np.uint32)
        keys, places, rest = map(np.concatenate, (self._keys, self._places, self._rest))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] + np.uint64(1)))
        return keys[order[first]], [x.tobytes() for x in np.split(places[order], first[1:])], rest[order[first]]


def _sender(files: list[str], groups: int) -> Callable:
    """Sends the suffixes that may repeat: the words around an anchor, or whole windows where their prefix is crowded."""
    reach = np.arange(-(_STARTS - 1), WINDOW_WORDS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shared, crowded in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shared = np.sort(np.array(shared, np.int64).view(np.uint64))
                crowded = np.sort(np.array(crowded, np.int64).view(np.uint64))
                suffixes, windows, before = _Occurrences(), _Occurrences(), 0
                for _, words in _documents(files[number]):
                    hashes = word_hashes([w for row in words for w in row])
                    anchor, first, last, prefix = anchored_runs([len(w) for w in words], hashes)
                    many = np.isin(prefix, crowded)
                    some = np.isin(prefix, shared) & ~many
                    anchor, start, end, known = anchor[some], first[some], last[some], prefix[some]
                    around = anchor[:, None] + reach
                    inside = (around >= start[:, None]) & (around < end[:, None] + WINDOW_WORDS)
                    symbols = np.where(inside, hashes[np.clip(around, 0, max(0, len(hashes) - 1))], np.uint64(0)) if len(anchor) else np.empty((0, len(reach)), np.uint64)
                    key = known.copy()
                    for column in symbols.T:
                        key = key * _STEP + column
                    suffixes.add(mixed(key), anchor + before, *(symbols >> np.uint64(32)).astype(np.uint32).T,
                                 (known >> np.uint64(32)).astype(np.uint32), (known & np.uint64(2**32 - 1)).astype(np.uint32))
                    lengths = last[many] - first[many] + 1
                    starts = np.repeat(first[many] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                    key = np.zeros(len(starts), np.uint64)
                    for i in range(WINDOW_WORDS):
                        key = key * _STEP + hashes[starts + i]
                    windows.add(mixed(key), starts + before)
                    before += len(hashes)
                keys, places, rest = suffixes.rows()
                for at in range(0, len(keys), 4096):
                    part = rest[at:at + 4096]
                    prefix = part[:, -2].astype(np.uint64) << np.uint64(32) | part[:, -1]
                    yield _suffix_batch(number, prefix, groups, places[at:at + 4096], [x.tobytes() for x in part[:, :-2]])
                keys, places, _ = windows.rows()
                for at in range(0, len(keys), 65536):
                    part = keys[at:at + 65536]
                    yield _suffix_batch(number, part, groups, places[at:at + 65536], [None] * len(part))
    return send


def _suffix_batch(number: int, prefix: np.ndarray, groups: int, places: list[bytes], around: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch([pa.array((mixed(prefix) % np.uint64(groups)).astype(np.int64)), pa.array(np.full(len(prefix), number, np.int32)),
                            pa.array(prefix.view(np.int64)), pa.array(places, pa.binary()), pa.array(around, pa.binary())],
                           ["group", "file", "prefix", "places", "around"])


def repeated_windows(around: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each suffix a bit mask: bit k is set if its window that starts k words left of the anchor is repeated.

    ``around`` has a row for each suffix: the words from ``_STARTS - 1`` left of the anchor on, zero where the suffix
    has no window; ``counts`` tells how often each row occurs.
    """
    left, right = around[:, :_STARTS - 1][:, ::-1], np.ascontiguousarray(around[:, _STARTS - 1:])
    order = np.argsort(right.view(f"S{right.shape[1] * right.itemsize}").ravel(), kind="stable")
    left, right, counts = left[order], right[order], counts[order]
    differs = np.cumsum(right[1:] != right[:-1], axis=1) > 0
    shared = np.concatenate([[0], WINDOW_WORDS - differs.sum(axis=1)])  # words shared with the suffix before
    reach = (around[order] != 0)
    reach_left = np.cumprod(reach[:, :_STARTS - 1][:, ::-1], axis=1).sum(axis=1)
    reach_right = np.cumprod(reach[:, _STARTS - 1:], axis=1).sum(axis=1)
    masks, agreed = np.zeros(len(around), np.int64), np.zeros(len(around), np.uint64)
    for k in range(_STARTS):
        if k:
            agreed = agreed * _STEP + left[:, k - 1].astype(np.uint64) + np.uint64(1)
        node = np.cumsum(shared < WINDOW_WORDS - k)
        own = np.flatnonzero((reach_left >= k) & (reach_right >= WINDOW_WORDS - k))
        _, same = np.unique(mixed(agreed[own] * _STEP + node[own].astype(np.uint64)), return_inverse=True)
        masks[own] |= (np.bincount(same, counts[own])[same] > 1).astype(np.int64) << k
    out = np.empty_like(masks)
    out[order] = masks
    return out


def _judge(suffixes: pa.Table) -> pa.Table:
    """The places of one group's suffixes that have repeated windows, with the mask of these."""
    counts = np.array([len(x) // 8 for x in suffixes["places"].to_pylist()], np.int64)
    whole = suffixes["around"].is_null().to_numpy()
    masks = np.zeros(len(counts), np.int64)
    if whole.any():
        _, same = np.unique(suffixes["prefix"].to_numpy()[whole], return_inverse=True)
        masks[whole] = np.bincount(same, counts[whole])[same] > 1
    if not whole.all():
        around = np.frombuffer(b"".join(x for x in suffixes["around"].to_pylist() if x is not None), np.uint32)
        masks[~whole] = repeated_windows(around.reshape(int((~whole).sum()), -1), counts[~whole])
    return suffixes.select(["file", "places"]).append_column("windows", pa.array(masks)).filter(pa.array(masks != 0))


def _cutter(files: list[str]) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, found in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = found.values
                places = [np.frombuffer(x, np.int64) for x in found.field("places").to_pylist()] if found else []
                masks = np.repeat(found.field("windows").to_numpy(), [len(x) for x in places]) if places else np.empty(0, np.int64)
                places = np.concatenate([*places, np.empty(0, np.int64)])
                order = np.argsort(places, kind="stable")
                places, masks, before = places[order], masks[order], 0
                for rows, words in _documents(files[number]):
                    lengths = [len(w) for w in words]
                    total = sum(lengths)
                    here = slice(*np.searchsorted(places, [before, before + total]))
                    edges = np.zeros(total + 1, np.int64)
                    for k in range(_STARTS):
                        starts = places[here][masks[here] >> k & 1 > 0] - k - before
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + WINDOW_WORDS, -1)
                    gone = np.cumsum(edges)[:total] > 0
                    kept, removed, at = [], [], 0
                    for row, length in zip(words, lengths, strict=True):
                        own = gone[at:at + length]
                        removed.append(n := int(own.sum()))
                        kept.append(b" ".join([w for w, x in zip(row, own.tolist(), strict=True) if not x] if n else row))
                        at += length
                    before += total
                    yield pa.record_batch([rows.column(0), pa.array(lengths, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return cut


def cut_repeated_passages(documents: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for each row of ``documents(doc_id, text, ...)``.

    ``text`` keeps the words, joined by single blanks, that lie in no window of 35 words that also starts elsewhere,
    in the same document or another.  All windows are judged on the texts as given, so every copy of a passage goes.

    Words are separated by ASCII white space and compared as they are.  Null, empty and blank texts have no words and
    give an empty text; texts of fewer than 35 words stay.  Rows that share a doc_id, or have none, are documents of
    their own, so a repeated row of 35 words or more loses all its words.  An empty table gives an empty result.  Other
    columns are ignored.  Words are compared by hashes: windows that differ in one word only are taken for equal with a
    chance of one in four billion.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "repeated-passages")
    written = scratch.write(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "documents")
    files = sorted(written.inputFiles())
    if not files:
        return spark.createDataFrame([], "doc_id long, n_words long, n_removed long, text string")
    numbers = spark.range(0, len(files), 1, len(files))

    prefixes = numbers.mapInArrow(_counter(files), "file int, prefix long, n long")
    total = F.sum("n").over(Window.partitionBy("prefix"))
    shared = scratch.write(prefixes.withColumn("total", total).where("total > 1"), "shared-prefixes")
    groups = max(1, (shared.agg(F.sum("n")).first()[0] or 0) // group_suffixes)
    wanted = shared.groupBy("file").agg(F.collect_list("prefix").alias("shared"),
                                        F.collect_list(F.when(F.col("total") > group_suffixes, F.col("prefix"))).alias("crowded"))
    suffixes = wanted.repartitionByRange(len(files), "file").mapInArrow(
        _sender(files, groups), "group long, file int, prefix long, places binary, around binary")
    repeats = scratch.write(suffixes.groupBy("group").applyInArrow(_judge, "file int, places binary, windows long"), "repeats")

    by_file = repeats.groupBy("file").agg(F.collect_list(F.struct("places", "windows")).alias("found"))
    placed = numbers.select(F.col("id").cast("int").alias("file")).join(by_file, "file", "left")
    return placed.repartitionByRange(len(files), "file").mapInArrow(_cutter(files), "doc_id long, n_words long, n_removed long, text string")
