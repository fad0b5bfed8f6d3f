"""Near-duplicate documents by min-max hashing, with every link confirmed on whole shingle sets.

Under each permutation of the shingles both the smallest and the largest value are kept, so one hash evaluation
gives two signature values.  Bands of signature values deal documents into buckets; a pair of long texts at
the similarity threshold misses every bucket with a chance below one in 100,000.  Texts of a few words have too few
shingles for that: two texts of 7 and 8 words that share 3 of 4 shingles are missed with a chance of one in 3,000.

Only what changes a component is compared.  Documents with equal shingle sets are one node from the start.  Then
come, in turn, each node with the smallest node it met in a bucket, each node with the smallest node of every
bucket, and at last the members of a bucket that are still in different components.  Large groups of near copies
are joined by the first two steps, whose pairs grow with the number of documents, not with the square of a group.
What remains for the last step, such as pages of one template, is compared by long sketches in blocks, and only pairs
near the threshold or above leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.components import connected_components
from roomledger.llm.scratch import Scratch, narrow_to
from roomledger.llm.words import mixed, texts, window_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 60
PERMUTATIONS_PER_BAND = 3
PERMUTATIONS = 2048

# Joins with rows of sets or sketches ask for a merge join: near copies compress so well that their files look small
# enough to broadcast when the rows are not.

_SEEDS = np.random.default_rng(20)
_FACTORS = _SEEDS.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _SEEDS.integers(0, 2**32, PERMUTATIONS, np.uint32)
_CHUNK = 256

# A sketch has one bit of each signature value.  At the threshold two texts differ in an eighth of the bits on average;
# a pair is turned away unseen only beyond that by seven deviations for short sketches and by more than five for long
# ones, a chance of one in ten million at most.
SHORT_SKETCH, SHORT_DIFFERENCE = 4, 69
LONG_SKETCH, LONG_DIFFERENCE = 64, 630
BLOCK_MEMBERS = 1024


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, with A-Z lower-cased; none for a text without words."""
    return np.unique(window_hashes(word_hashes((text or b"").lower().split()), SHINGLE_WORDS))


def _extremes(shingles: np.ndarray, permutations: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest value of a non-empty shingle set under each permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(permutations, 2**32 - 1, np.uint32)
    high = np.zeros(permutations, np.uint32)
    for at in range(0, len(short), _CHUNK):
        values = np.multiply.outer(_FACTORS[:permutations], short[at:at + _CHUNK]) + _SHIFTS[:permutations, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return low, high


def _bits(low: np.ndarray, high: np.ndarray, words: int) -> np.ndarray:
    bits = np.concatenate([low, high])[:64 * words] >> np.uint32(10) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and the short sketch of a non-empty shingle set."""
    low, high = _extremes(shingles, BANDS * PERMUTATIONS_PER_BAND)
    pairs = (low.astype(np.uint64) << np.uint64(32) | high).reshape(BANDS, PERMUTATIONS_PER_BAND)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(PERMUTATIONS_PER_BAND):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + pairs[:, i])
    return keys.view(np.int64), _bits(low, high, SHORT_SKETCH)


def long_sketch(shingles: np.ndarray) -> np.ndarray:
    return _bits(*_extremes(shingles, PERMUTATIONS), LONG_SKETCH)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands, sketches = [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            linkable = len(shingles) and doc_id is not None
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if linkable else None)
            keys, sketch = signature(shingles) if linkable else (None, None)
            bands.append(keys)
            sketches.append(sketch)
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                              ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = pa.array([shingle_set(t).view(np.int64) for t in texts(part.column(1))], pa.list_(pa.int64()))
            yield pa.record_batch([part.column(0), sets], ["node", "shingles"])


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [long_sketch(shingle_set(text)) for text in texts(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(sketches, pa.list_(pa.int64()))], ["node", "long_sketch"])


def _confirmed(documents: DataFrame, pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Those of the written pairs ``(a, b)`` that are links by their whole shingle sets."""
    ids = scratch.write(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    sets = scratch.write(narrow_to(documents, ids, "doc_id").mapInArrow(_sets, "node long, shingles array<long>"),
                         "shingle-sets")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    links = scratch.write(
        pairs.join(sets.toDF("a", "a_set").hint("merge"), "a").join(sets.toDF("b", "b_set").hint("merge"), "b")
        .where(100 * shared >= MIN_PERCENT * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b"), "confirmed")
    scratch.drop(sets, ids)
    return links


def _differing(a: Column, b: Column) -> Column:
    """Bits that differ between two sketches."""
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _plausible(a: Column, b: Column) -> Column:
    """Sizes and short sketches do not rule the pair out."""
    sizes = a["n_shingles"], b["n_shingles"]
    return ((100 * F.least(*sizes) >= MIN_PERCENT * F.greatest(*sizes))
            & (_differing(a["sketch"], b["sketch"]) <= SHORT_DIFFERENCE))


def _compare(members: pa.Table) -> pa.Table:
    """Pairs of one or more buckets' blocks whose sizes and long sketches do not rule them out."""
    members = members.sort_by([("bucket", "ascending"), ("first", "ascending"), ("second", "ascending"), ("block", "ascending")])
    bucket, first, second, block, node, label, size = (members[n].to_numpy() for n in ("bucket", "first", "second", "block", "node", "label", "n_shingles"))
    sketches = members["long_sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), LONG_SKETCH)
    bands = members["bands"].combine_chunks().flatten().to_numpy().reshape(len(node), BANDS)
    starts = np.flatnonzero((np.diff(bucket, prepend=bucket[:1] ^ 1) != 0) | (np.diff(first, prepend=-1) != 0) | (np.diff(second, prepend=-1) != 0))
    found = [np.empty((0, 2), np.int64)]
    for at, end in zip(starts, [*starts[1:], len(node)], strict=True):
        cut = at + int(np.searchsorted(block[at:end], second[at])) if first[at] != second[at] else at
        left = np.arange(at, end if cut == at else cut)
        for right in np.array_split(np.arange(cut, end), max(1, (end - cut) // 256)):
            a, b = np.nonzero((label[left, None] < label[right]) if cut == at else (label[left, None] != label[right]))
            a, b = left[a], right[b]
            fits = 100 * np.minimum(size[a], size[b]) >= MIN_PERCENT * np.maximum(size[a], size[b])
            a, b, differing = a[fits], b[fits], np.zeros(int(fits.sum()), np.int64)
            for part in range(0, LONG_SKETCH, 8):  # a pair is dropped as soon as it differs too much
                differing += np.bitwise_count(sketches[a, part:part + 8] ^ sketches[b, part:part + 8]).sum(axis=1, dtype=np.int64)
                near = differing <= LONG_DIFFERENCE
                a, b, differing = a[near], b[near], differing[near]
            shared = np.where(bands[a] == bands[b], bands[a], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            once = shared == bucket[at]  # of the buckets that both are in, the smallest tells of the pair
            found.append(np.stack([node[a[once]], node[b[once]]], axis=1))
    pairs = np.concatenate(found)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _alike(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of a bucket's members with different labels that may be links.

    A large bucket is cut into blocks, of which each meets each in a group of its own; small buckets share groups.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    groups = max(1, members.count() // BLOCK_MEMBERS)
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(groups))).otherwise(F.xxhash64("bucket", "first", "second"))
    return (dealt.withColumn("group", group).drop("blocks", "other").groupBy("group").applyInArrow(_compare, "a long, b long"))


def near_duplicates(documents: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents(doc_id, text, ...)``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least 0.75.
    ``component_id`` is the smallest doc_id reachable by links and ``kept`` marks the document that has it.

    Null, empty and blank texts have no shingles and are linked with nothing; a text of fewer than five words is one
    shingle.  Rows that share a doc_id count as one document for the links.  A row without doc_id is linked with
    nothing, has no component and is kept.  Other columns are ignored.
    """
    scratch = scratch or Scratch(documents.sparkSession, "near-duplicates")
    source = documents
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = scratch.write(documents.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"), "signatures")

    same_set = scratch.write(signed.where("set_key is not null").groupBy("set_key")
                             .agg(F.min("doc_id").alias("node")), "distinct-sets")
    nodes = signed.join(same_set.withColumnRenamed("node", "doc_id"), ["set_key", "doc_id"], "left_semi")
    about = nodes.select(F.col("doc_id").alias("node"), F.struct("n_shingles", "sketch").alias("about"))
    dealt = nodes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    shared = (dealt.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("bucket", "first"))
    members = scratch.write(dealt.join(shared, "bucket"), "buckets")

    with_first = (members.where("node > first").select("node", "first").distinct()
                  .join(about, "node").join(about.toDF("first", "about_first"), "first")
                  .where(_plausible(F.col("about"), F.col("about_first"))).select(F.col("node").alias("a"), F.col("first").alias("b")))
    with_first = scratch.write(with_first, "with-first")

    links = _confirmed(documents, scratch.write(with_first.groupBy("a").agg(F.min("b").alias("b")), "pairs"), scratch)
    components = connected_components(links, scratch)

    def labelled(df: DataFrame, node: str, label: str) -> DataFrame:
        return df.join(components.toDF(node, label), node, "left").withColumn(label, F.coalesce(label, node))

    def add_links(pairs: DataFrame) -> None:
        nonlocal links, components
        pairs = scratch.write(pairs, "pairs")
        if not pairs.isEmpty():
            links = links.union(_confirmed(documents, pairs, scratch))
            components = connected_components(links, scratch)

    add_links(labelled(labelled(with_first, "a", "a_label"), "b", "b_label").where("a_label <> b_label").select("a", "b"))

    placed = labelled(members.select("bucket", "node"), "node", "label")
    mixed_buckets = (placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                     .where("low < high").select("bucket"))
    apart = scratch.write(placed.join(mixed_buckets, "bucket"), "apart")
    ids = scratch.write(apart.select(F.col("node").alias("doc_id")).distinct(), "apart-ids")
    sketches = narrow_to(documents, ids, "doc_id").mapInArrow(_long_sketches, "node long, long_sketch array<long>")
    bands = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bands")
    apart = apart.select("bucket", "node", "label").join(bands.hint("merge"), "node").join(sketches.hint("merge"), "node")
    add_links(_alike(scratch.write(apart, "apart-sketches")))

    scratch.keep(source, signed, same_set, components)
    result = labelled(signed.select("doc_id", "n_shingles", "set_key").join(same_set, "set_key", "left"), "node", "label")
    component = F.coalesce("label", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(documents: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """The rows and columns of ``documents`` with one row of each group of near duplicates.

    The row with the smallest doc_id stays.  Each row counts as a document of its own, also where rows share a doc_id or
    have none; of those with one doc_id any may stay, and a row without doc_id only where no other row has one.
    """
    scratch = scratch or Scratch(documents.sparkSession, "near-duplicates")
    keyed, key = scratch.write_keyed(documents, "keyed")
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), scratch).select(F.col("doc_id").alias("row"), "component_id")
    ids = keyed.select(F.col(key).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    groups = scratch.write(groups.join(ids, "row"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"))
    dropped = scratch.write(groups.join(first.select("first.row"), "row", "left_anti").select(F.col("row").alias(key)), "dropped")
    scratch.keep(keyed, dropped)
    return narrow_to(keyed, dropped, key, keep=False).select(documents.columns)
