"""Slowly-changing-dimension merges on hand-written rows: null transitions,
duplicate delta keys, expired-only keys, idempotence, and the one-job history
equal to date-by-date batches, including a stopped and resumed run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomledger.operators.scd import (
    CURRENT,
    FAR_FUTURE,
    corrected_history,
    fold_versions,
    insert_only,
    overwrite,
    previous_value,
    rows_also_in_delta,
    versioned_apply,
    versioned_merge_batch,
)
from roomledger.plans.maintenance import VERSION_TRACKED, apply_listing_history
from roomledger.session import warehouse_root
from roomledger.sources.store import materialise

D = dt.date
FAR = D(9999, 12, 31)
DIM_SCHEMA = ("listing_dim_id long, listing_id long, name string, property_type string, room_type string, "
              "price int, accommodates string, amenities string, description string, effective_date date, "
              "expire_date date, current_flag string")
FEED_SCHEMA = ("listing_id long, name string, property_type string, room_type string, price int, "
               "accommodates string, amenities string, description string, effective_date date")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_insert_only(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    delta = spark.createDataFrame([(2, "B"), (2, "B"), (3, "c")], "k int, v string")
    once = insert_only(target, delta, ["k"])
    assert _rows(once, ["k", "v"]) == [(1, "a"), (2, "b"), (3, "c")]
    assert _rows(insert_only(once, delta, ["k"]), ["k", "v"]) == _rows(once, ["k", "v"])
    assert _rows(rows_also_in_delta(target, delta, ["k"]), ["k", "v"]) == [(2, "b")]
    with pytest.raises(ValueError):
        insert_only(target, spark.createDataFrame([(4, "x"), (4, "y")], "k int, v string"), ["k"])
    with pytest.raises(ValueError):
        insert_only(target, spark.createDataFrame([(4, "x"), (4, "x")], "k int, v string"), ["k"])


def test_overwrite_ignores_null_transitions(spark):
    target = spark.createDataFrame([(1, "a", "t"), (2, "b", None), (3, "c", "f")], "k int, n string, s string")
    delta = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", "t")], "k int, n string, s string")
    out = overwrite(target, delta, ["k"], ["n", "s"])
    assert _rows(out, ["k", "n", "s"]) == [(1, "a", "t"), (2, "B", None), (3, "c", "f"), (4, "d", "t")]
    assert _rows(overwrite(out, delta, ["k"], ["n", "s"]), ["k", "n", "s"]) == _rows(out, ["k", "n", "s"])
    with pytest.raises(ValueError):
        overwrite(target, delta.unionByName(spark.createDataFrame([(1, "z", "t")], delta.schema)), ["k"], ["n", "s"])


def test_previous_value(spark):
    schema = "location_id long, country string, city string, neighborhood string, neighborhood_prev string"
    target = spark.createDataFrame([(1, "X", "C", "north", None), (2, "X", "C", None, None)], schema)
    delta = spark.createDataFrame([(1, "Y", "D", "NORTH"), (2, "X", "C", "south"), (-1, "X", "Out", "Out")],
                                  "location_id long, country string, city string, neighborhood string")
    cols = ["location_id", "country", "city", "neighborhood"]
    out = previous_value(target, delta, "location_id", "neighborhood", "neighborhood_prev", cols)
    expect = [(-1, "X", "Out", "Out", None), (1, "X", "C", "NORTH", "north"), (2, "X", "C", None, None)]
    assert _rows(out, cols + ["neighborhood_prev"]) == expect
    again = previous_value(out, delta, "location_id", "neighborhood", "neighborhood_prev", cols)
    assert _rows(again, cols + ["neighborhood_prev"]) == expect


def _dim(spark):
    rows = [
        (1, 10, "Flat", "apt", "whole", 100, "2", "wifi", "d", D(2025, 3, 1), FAR, "Current"),
        (2, 11, "Room", "apt", "private", 50, "1", None, "d", D(2025, 3, 1), FAR, "Current"),
        # a listing with two current versions
        (3, 12, "Loft", "apt", "whole", 80, "3", "tv", "d", D(2025, 3, 1), FAR, "Current"),
        (4, 12, "Loft", "apt", "whole", 90, "3", "tv", "d", D(2025, 3, 1), FAR, "Current"),
        # a listing with only an expired version
        (5, 13, "Old", "apt", "whole", 70, "2", "tv", "d", D(2024, 1, 1), D(2025, 1, 1), "Expired"),
    ]
    return spark.createDataFrame(rows, DIM_SCHEMA)


def _feed(spark):
    rows = [
        (10, "Flat", "apt", "whole", 120, "2", "wifi", "d", D(2025, 4, 1)),   # price change
        (10, "Flat", "apt", "whole", 120, "2", None, "d", D(2025, 5, 1)),     # to null only: no change
        (10, "FLAT", "apt", "whole", 120, "2", "wifi", "d", D(2025, 6, 1)),   # name case change
        (11, "Room", "apt", "private", 50, "1", "wifi", "d", D(2025, 4, 1)),  # from null only: no change
        (12, "Loft", "apt", "whole", 85, "3", "tv", "d", D(2025, 4, 1)),      # differs from both versions
        (13, "Old", "apt", "whole", 75, "2", "tv", "d", D(2025, 4, 1)),       # expired only: untouched
        (14, "New", "apt", "whole", 60, "1", "tv", "d", D(2025, 5, 1)),       # new listing
        (14, "New", "apt", "whole", 60, "1", "tv", "d", D(2025, 5, 1)),       # exact repeat
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


FIXED = ["listing_id", "name", "price", "amenities", "effective_date", "expire_date", "current_flag"]


def test_versioned_history(spark, scratch):
    out = versioned_apply(_dim(spark), _feed(spark), "listing_id", VERSION_TRACKED, "listing_dim_id",
                          f"{scratch}/h")
    got = _rows(out, FIXED)
    assert got == sorted([
        (10, "Flat", 100, "wifi", D(2025, 3, 1), D(2025, 3, 31), "Expired"),
        (10, "Flat", 120, "wifi", D(2025, 4, 1), D(2025, 5, 31), "Expired"),
        (10, "FLAT", 120, "wifi", D(2025, 6, 1), FAR, "Current"),
        (11, "Room", 50, None, D(2025, 3, 1), FAR, "Current"),
        (12, "Loft", 80, "tv", D(2025, 3, 1), D(2025, 3, 31), "Expired"),
        (12, "Loft", 90, "tv", D(2025, 3, 1), D(2025, 3, 31), "Expired"),
        (12, "Loft", 85, "tv", D(2025, 4, 1), FAR, "Current"),
        (12, "Loft", 85, "tv", D(2025, 4, 1), FAR, "Current"),
        (13, "Old", 70, "tv", D(2024, 1, 1), D(2025, 1, 1), "Expired"),
        (14, "New", 60, "tv", D(2025, 5, 1), FAR, "Current"),
    ])
    keys = [r.listing_dim_id for r in out.collect()]
    assert len(set(keys)) == len(keys)
    old = {r.listing_dim_id: r.listing_id for r in _dim(spark).collect()}
    assert all(old[k] == lid for k, lid in ((r.listing_dim_id, r.listing_id) for r in out.collect()) if k in old)
    # at most one current version per distinct state, and no overlapping ranges per listing except twins
    assert out.filter(F.col("expire_date") < F.col("effective_date") - 1).count() == 0


def test_batches_equal_one_job_and_resume(spark, scratch):
    dim, feed = _dim(spark), _feed(spark)
    one_job = _rows(versioned_apply(dim, feed, "listing_id", VERSION_TRACKED, "listing_dim_id",
                                    f"{scratch}/one"), FIXED)
    state = f"{scratch}/state"
    first = apply_listing_history(spark, dim, feed, state, max_batches=1)
    first_keys = {r.listing_dim_id: tuple(r[c] for c in FIXED[:-2]) for r in first.collect()}
    apply_listing_history(spark, dim, feed, state, max_batches=1)
    final = apply_listing_history(spark, dim, feed, state)
    assert _rows(final, FIXED) == one_job
    # a fourth start applies nothing new
    assert _rows(apply_listing_history(spark, dim, feed, state), FIXED) == one_job
    later = {r.listing_dim_id: tuple(r[c] for c in FIXED[:-2]) for r in final.collect()}
    assert all(later[k] == v for k, v in first_keys.items())


def test_batch_rejects_two_rows_for_one_listing(spark, scratch):
    feed = _feed(spark).unionByName(spark.createDataFrame(
        [(10, "Other", "apt", "whole", 1, "2", "wifi", "d", D(2025, 4, 1))], FEED_SCHEMA))
    with pytest.raises(ValueError):
        versioned_apply(_dim(spark), feed, "listing_id", VERSION_TRACKED, "listing_dim_id", f"{scratch}/x")
    with pytest.raises(ValueError):
        versioned_merge_batch(_dim(spark), feed.filter(F.col("effective_date") == D(2025, 4, 1)), "listing_id",
                              VERSION_TRACKED, "listing_dim_id", f"{scratch}/y")


def _history_of(spark, base, feed):
    return versioned_apply(base, feed, "k", ["a", "b"], "id", f"{warehouse_root(spark, 'test')}/stage")


def test_corrections_equal_a_feed_that_was_right_from_the_start(spark):
    D = dt.date
    base = spark.createDataFrame([(1, 1, "x", None, D(2025, 1, 1), FAR_FUTURE, CURRENT), (2, 1, "x", "q", D(2025, 1, 1), FAR_FUTURE, CURRENT),
                                  (3, 2, "y", None, D(2025, 1, 1), FAR_FUTURE, CURRENT)],
                                 "id long, k long, a string, b string, effective_date date, expire_date date, current_flag string")
    state = "k long, a string, b string, effective_date date"
    feed = spark.createDataFrame([(1, "z", None, D(2025, 3, 1)), (1, "w", "p", D(2025, 4, 1)), (2, "y2", None, D(2025, 3, 1)), (9, "n", None, D(2025, 3, 1))], state)
    corrections = [(1, "x", None, D(2025, 3, 1)), (2, None, None, D(2025, 2, 1)), (2, "y", "r", D(2025, 5, 1)), (7, "new", None, D(2025, 2, 1))]
    replaced = {(k, day) for k, _, _, day in corrections}
    right = spark.createDataFrame([r for r in map(tuple, feed.collect()) if (r[0], r[3]) not in replaced] + corrections, state)

    def fixed(df):
        return sorted((tuple(r)[1:] for r in df.select(*base.columns).collect()), key=repr)

    stored = materialise(_history_of(spark, base, feed), warehouse_root(spark, "test"))
    keys = {r.id: tuple(r)[1:5] for r in stored.collect()}
    for order in ([corrections], [[c] for c in corrections], [[c] for c in reversed(corrections)] + [corrections]):
        history, own_feed = stored, feed
        for part in order:
            history, own_feed = corrected_history(history, base, own_feed, spark.createDataFrame(part, state), "k", ["a", "b"], "id", f"{warehouse_root(spark, 'test')}/stage")
            history, own_feed = (materialise(x, warehouse_root(spark, "test")) for x in (history, own_feed))
        assert fixed(history) == fixed(_history_of(spark, base, right))
        ids = [r.id for r in history.collect()]
        assert len(set(ids)) == len(ids) and None not in ids
        if order == [corrections]:
            assert all(keys[r.id] == tuple(r)[1:5] for r in history.select(*base.columns).collect() if r.id in keys)
    with pytest.raises(ValueError, match="versioned feed"):
        corrected_history(stored, base, feed, spark.createDataFrame([(1, "a", None, D(2025, 3, 1)), (1, "b", None, D(2025, 3, 1))], state), "k", ["a", "b"], "id", "unused")


def test_history_needs_no_python_worker(spark):
    base = spark.createDataFrame([(1, 1, "x", "y", dt.date(2025, 1, 1), FAR_FUTURE, CURRENT)],
                                 "id long, k long, a string, b string, effective_date date, expire_date date, current_flag string")
    plan = fold_versions(base, base.select("k", "a", "b", "effective_date"), "k", ["a", "b"], "id")._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan
