"""Slowly-changing-dimension merges as pure DataFrame functions.

Each merge is ``(target, delta) -> new target``; callers write the result to
a new table version, never over the version being read.  A change is
detected with the warehouse's rule (:func:`differs_any`): an attribute counts
as changed only when it is non-null on both sides and differs.  Matching is
always by an explicit marker column, never by testing a key for null, because
null is a real value in these feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions import differs_any
from roomledger.operators.keys import with_dense_key
from roomledger.operators.quality import assert_unique_keys
from roomledger.sources.store import materialise

CURRENT, EXPIRED = "Current", "Expired"
FAR_FUTURE = dt.date(9999, 12, 31)


def insert_only(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Type 0: add delta rows whose key is new; existing rows never change.

    Two rows for one new key are an error, equal ones too.
    """
    new = delta.select(*target.columns).join(target.select(*keys).distinct(), keys, "left_anti")
    assert_unique_keys(new, keys, "insert-only delta")
    return target.unionByName(new)


def rows_also_in_delta(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs in the delta (a semi-join: delta repeats do not repeat rows)."""
    return target.join(delta.select(*keys), keys, "left_semi")


def overwrite(target: DataFrame, delta: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Type 1: a matched target row whose tracked attributes changed takes all of the
    delta's values (nulls included); new keys are inserted; result is distinct."""
    delta = delta.select(*keys, *tracked).distinct()
    dup = delta.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"overwrite delta holds several rows for key {dup[0].asDict()}")
    d = delta.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in tracked], F.lit(True).alias("_hit"))
    joined = target.select(*keys, *tracked).join(d, keys, "left")
    changed = F.coalesce(F.col("_hit"), F.lit(False)) & differs_any(
        [F.col(c) for c in tracked], [F.col(f"_d_{c}") for c in tracked])
    updated = joined.select(*keys, *[F.when(changed, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c)
                                     for c in tracked])
    inserts = delta.join(target.select(*keys).distinct(), keys, "left_anti")
    return updated.unionByName(inserts).distinct()


def previous_value(target: DataFrame, delta: DataFrame, key: str, column: str, prev: str,
                   insert_columns: list[str]) -> DataFrame:
    """Type 3: a matched row whose ``column`` changed keeps the old value in ``prev``.

    Other columns of matched rows never change.  Unmatched delta rows are
    inserted with ``prev`` null.  Two delta rows for one key are an error, equal ones too.
    """
    assert_unique_keys(delta, [key], "previous-value delta")
    d = delta.select(key, F.col(column).alias("_d_new"), F.lit(True).alias("_hit"))
    joined = target.join(d, key, "left")
    changed = F.coalesce(F.col("_hit"), F.lit(False)) & differs_any([F.col(column)], [F.col("_d_new")])
    updated = joined.select(*[
        F.when(changed, F.col(column)).otherwise(F.col(prev)).alias(prev) if c == prev else
        F.when(changed, F.col("_d_new")).otherwise(F.col(column)).alias(column) if c == column else
        F.col(c) for c in target.columns])
    inserts = (delta.join(target.select(key), key, "left_anti")
               .select(*[F.col(c) for c in insert_columns])
               .withColumn(prev, F.lit(None).cast("string"))
               .select(*target.columns))
    return updated.unionByName(inserts)


def versioned_delta_union(target: DataFrame, feed: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Merge input of a versioned (type 2) merge.

    Every feed row keyed by its natural key, plus one unkeyed copy per pair of
    a feed row and a *current* target version of the same key that differs.
    """
    keyed = feed.select(F.col(key).cast("long").alias("merge_key"), *feed.columns)
    current = target.filter(F.col("current_flag") == CURRENT).select(
        F.col(key).alias("_t_key"), *[F.col(c).alias(f"_t_{c}") for c in tracked])
    pairs = feed.join(current, feed[key] == current["_t_key"])
    changed = pairs.filter(differs_any([F.col(c) for c in tracked], [F.col(f"_t_{c}") for c in tracked]))
    unkeyed = changed.select(F.lit(None).cast("long").alias("merge_key"), *feed.columns)
    return keyed.unionByName(unkeyed)


def next_keys(new_rows: DataFrame, target: DataFrame, key_col: str, stage_path: str, order: list[Column] | None = None) -> DataFrame:
    """Give new rows keys above every existing key, dense among themselves, rising in ``order`` when given."""
    top = target.agg(F.max(key_col).alias("m")).first()["m"] or 0
    keyed = with_dense_key(new_rows.drop(key_col), "_k", stage_path, order)
    return keyed.select((F.col("_k") + F.lit(top)).alias(key_col), *[c for c in new_rows.columns if c != key_col])


def versioned_merge_batch(target: DataFrame, batch: DataFrame, key: str, tracked: list[str],
                          key_col: str, stage_path: str, everything: DataFrame | None = None) -> DataFrame:
    """Type 2 merge of one batch (at most one row per natural key, one effective date each).

    ``target`` holds all versions of the batch's keys; ``everything`` is the whole dimension where that is more, so that
    new keys exceed all there are.

    A current version that differs from its batch row expires the day before
    the row's effective date, and the row becomes a new current version (one
    per expired version).  A batch row whose key has no version at all is
    inserted.  Keys with only expired versions, and unchanged ones, stay.
    """
    batch = batch.distinct()
    assert_unique_keys(batch, [key], "versioned batch")
    b = batch.select(F.col(key).alias("_b_key"), *[F.col(c).alias(f"_b_{c}") for c in tracked],
                     F.col("effective_date").alias("_b_eff"))
    joined = target.join(b, target[key] == b["_b_key"], "left")
    hit = (F.col("_b_key").isNotNull() & (F.col("current_flag") == CURRENT)
           & differs_any([F.col(c) for c in tracked], [F.col(f"_b_{c}") for c in tracked]))
    joined = joined.withColumn("_changed", hit)
    kept = joined.select(*[
        F.when(F.col("_changed"), F.lit(EXPIRED)).otherwise(F.col(c)).alias(c) if c == "current_flag" else
        F.when(F.col("_changed"), F.date_sub(F.col("_b_eff"), 1)).otherwise(F.col(c)).alias(c)
        if c == "expire_date" else F.col(c) for c in target.columns])
    versions = joined.filter(F.col("_changed")).select(
        F.lit(None).cast("long").alias(key_col), F.col("_b_key").alias(key),
        *[F.col(f"_b_{c}").alias(c) for c in tracked], F.col("_b_eff").alias("effective_date"))
    inserts = batch.join(target.select(key).distinct(), key, "left_anti").select(
        F.lit(None).cast("long").alias(key_col), key, *tracked, "effective_date")
    new_rows = (versions.unionByName(inserts)
                .withColumns({"expire_date": F.lit(FAR_FUTURE), "current_flag": F.lit(CURRENT)})
                .select(*target.columns))
    return kept.unionByName(next_keys(new_rows, target if everything is None else everything, key_col, stage_path).select(*target.columns))


def fold_versions(target: DataFrame, feed: DataFrame, key: str, tracked: list[str], key_col: str) -> DataFrame:
    """The versions of all keys of ``target`` and ``feed`` after the feed's full states took effect, oldest first.

    New versions have no ``key_col`` yet.  The change rule is not transitive (a change to or from null is ignored), so
    each key's states are folded in order.  A key's group holds its versions and one state per effective date.
    """
    cols = target.columns
    types = dict(target.dtypes)

    def row(values: dict[str, Column]) -> Column:
        return F.struct(*[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in cols])

    def apply(versions: Column, state: Column) -> Column:
        new = row({key: state[key], **{c: state[c] for c in tracked}, "effective_date": state["effective_date"],
                   "expire_date": F.lit(FAR_FUTURE), "current_flag": F.lit(CURRENT)})

        def changed(version: Column) -> Column:
            return ((version["current_flag"] == CURRENT)
                    & differs_any([version[c] for c in tracked], [state[c] for c in tracked]))

        expired = F.transform(versions, lambda v: F.when(changed(v), row(
            {c: v[c] for c in cols} | {"current_flag": F.lit(EXPIRED), "expire_date": F.date_sub(state["effective_date"], 1)}))
            .otherwise(row({c: v[c] for c in cols})))
        return F.when(F.size(versions) == 0, F.array(new)).otherwise(
            F.concat(expired, F.transform(F.filter(versions, changed), lambda _: new)))

    old = target.select(key, row({c: F.col(c) for c in cols}).alias("version"), F.lit(None).alias("state"))
    state = F.struct("effective_date", key, *tracked)
    both = old.unionByName(feed.select(key, F.lit(None).alias("version"), state.alias("state")))
    groups = both.groupBy(key).agg(F.collect_list("version").alias("versions"), F.sort_array(F.collect_list("state")).alias("states"))
    return groups.select(F.inline(F.aggregate("states", F.col("versions"), apply)))


def checked_feed(feed: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """The feed's distinct states; two different ones for a key and date are an error."""
    feed = feed.select(key, *tracked, "effective_date").distinct()
    assert_unique_keys(feed, [key, "effective_date"], "versioned feed")
    return feed


def versioned_apply(target: DataFrame, feed: DataFrame, key: str, tracked: list[str], key_col: str,
                    stage_path: str) -> DataFrame:
    """Type 2 history: apply a feed of full states in effective-date order, one merge per date.

    Equivalent to running :func:`versioned_merge_batch` once per effective date, but in one job in which only keys
    present in the feed are touched.
    """
    feed = checked_feed(feed, key, tracked)
    touched = feed.select(key).distinct()
    cols = target.columns
    # Written once: both the kept and the new versions read the same fold output.
    folded = materialise(fold_versions(target.join(touched, key, "left_semi"), feed, key, tracked, key_col), f"{stage_path}-fold")
    existing, fresh = folded.filter(F.col(key_col).isNotNull()), folded.filter(F.col(key_col).isNull())
    return (target.join(touched, key, "left_anti").select(*cols).unionByName(existing.select(*cols))
            .unionByName(next_keys(fresh, target, key_col, f"{stage_path}-keys").select(*cols)))


def versions_by_date(target: DataFrame, feed: DataFrame, key: str, tracked: list[str], key_col: str, stage_path: str,
                     everything: DataFrame) -> DataFrame:
    """The versions of ``target`` after the feed, from which :func:`states_by_date` tells those after each of its dates.

    ``everything`` is the whole dimension, so that new keys exceed all there are.  The feed must be newer than what
    ``target`` has had applied.
    """
    marked = target.withColumn("_was_until", F.when(F.col("current_flag") == CURRENT, F.col("expire_date")))
    folded = materialise(fold_versions(marked, checked_feed(feed, key, tracked), key, tracked, key_col), f"{stage_path}-fold")
    fresh = next_keys(folded.where(F.col(key_col).isNull()), everything, key_col, f"{stage_path}-keys", [F.col("effective_date")])
    return (folded.where(F.col(key_col).isNotNull()).withColumn("_new", F.lit(False))
            .unionByName(fresh.withColumn("_new", F.lit(True))))


def states_by_date(versions: DataFrame) -> DataFrame:
    """Rows of :func:`versions_by_date` in each state they have had, from date ``_since`` until ahead of date ``_until``.

    A null sets no bound.  A version that the feed has made expire has two states: before, it was current.
    """
    ended = (F.col("current_flag") == EXPIRED) & (F.col("_new") | F.col("_was_until").isNotNull())
    begun = F.when(F.col("_new"), F.col("effective_date"))
    change = F.date_add("expire_date", 1)
    no_date = F.lit(None).cast("date")

    def state(flag: Column, expire: Column, since: Column, until: Column) -> Column:
        return F.struct(flag.alias("current_flag"), expire.alias("expire_date"), since.alias("_since"), until.alias("_until"))

    last = state(F.col("current_flag"), F.col("expire_date"), F.when(ended, change).otherwise(begun), no_date)
    earlier = state(F.lit(CURRENT), F.coalesce("_was_until", F.lit(FAR_FUTURE)), begun, change)
    states = F.when(ended, F.array(earlier, last)).otherwise(F.array(last))
    same = [c for c in versions.columns if c not in ("current_flag", "expire_date")]
    return versions.select(*same, F.inline(states))


def corrected_history(history: DataFrame, first: DataFrame, feed: DataFrame, corrections: DataFrame, key: str,
                      tracked: list[str], key_col: str, stage_path: str) -> tuple[DataFrame, DataFrame]:
    """``(history, feed)`` as if the feed had held ``corrections`` from the start.

    A correction takes the place of the feed's state for its key and date, or joins the feed.  Only the keys it names
    are folded anew, from their versions ahead of the feed (``first``).  A version that comes out as it was, save for
    its expiry, keeps its key; of equal versions, as many as there are now.
    """
    corrections = checked_feed(corrections, key, tracked)
    feed = (checked_feed(feed, key, tracked).join(corrections.select(key, "effective_date"), [key, "effective_date"], "left_anti")
            .unionByName(corrections))
    touched = corrections.select(key).distinct()
    folded = fold_versions(first.join(touched, key, "left_semi"), feed.join(touched, key, "left_semi"), key, tracked, key_col)
    same = [key, *tracked, "effective_date"]
    nth = F.row_number().over(Window.partitionBy(*same).orderBy(F.col(key_col).asc_nulls_last()))
    known = (history.join(touched, key, "left_semi").withColumn("_n", nth)
             .select(F.col(key_col).alias("_known"), F.struct(*same, "_n").alias("_version")))
    folded = folded.withColumn("_n", nth).withColumn("_version", F.struct(*same, "_n"))
    kept = materialise(folded.join(known, folded["_version"].eqNullSafe(known["_version"]), "left")
                       .withColumn(key_col, F.col("_known")).select(*history.columns), f"{stage_path}-corrected")
    fresh = next_keys(kept.where(F.col(key_col).isNull()), history, key_col, f"{stage_path}-keys")
    return (history.join(touched, key, "left_anti").unionByName(kept.where(F.col(key_col).isNotNull()))
            .unionByName(fresh.select(*history.columns))), feed
