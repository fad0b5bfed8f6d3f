"""Maintenance runs on the sample tables: history laws, restart equality,
late loads, incremental review loads, validity report against brute force."""

import datetime as dt
import itertools

import pandas as pd
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.plans import maintenance
from roomledger.plans.facts import distinct_reviews
from roomledger.plans.warehouse import Warehouse
from tests.conftest import sample

FIXED = ["listing_id", "name", "property_type", "room_type", "price", "accommodates", "amenities",
         "description", "effective_date", "expire_date", "current_flag"]


def _fixed(df):
    return sorted(tuple(r[c] for c in FIXED) for r in df.collect())


def test_history_one_job_equals_batches(spark):
    src = sample("sf0.01")
    one = reports.listing_scd2_apply(spark, src)
    batches = reports.listing_history_restart(spark, src)
    assert _fixed(one) == _fixed(batches)
    keys = [r.listing_dim_id for r in one.collect()]
    assert len(keys) == len(set(keys))
    # An expired version always has one that replaces it, so a listing keeps as many current versions as it began with.
    first = Warehouse.shared(spark, src).table("listing_dim").groupBy("listing_id").agg(F.count("*").alias("n"))
    current = one.where("current_flag = 'Current'").groupBy("listing_id").agg(F.count("*").alias("c"))
    assert first.join(current, "listing_id", "left").where("not n <=> c").count() == 0


def _brute_overlaps(history: pd.DataFrame) -> dict:
    out = {}
    for lid, g in history.groupby("listing_id"):
        rows = list(g[["effective_date", "expire_date"]].itertuples(index=False))
        out[lid] = sum(1 for a, b in itertools.combinations(rows, 2)
                       if a[0] <= b[1] and b[0] <= a[1] and a[0] <= a[1] and b[0] <= b[1])
    return out


def test_validity_report_matches_brute_force(spark):
    D = dt.date
    rows = [(1, D(2025, 1, 1), D(2025, 1, 31), "Expired"), (1, D(2025, 1, 31), D(9999, 12, 31), "Current"),
            (1, D(2025, 1, 10), D(2025, 1, 9), "Expired"), (2, D(2025, 1, 1), D(2025, 12, 31), "Current"),
            (2, D(2025, 1, 1), D(2025, 12, 31), "Current"), (2, D(2025, 6, 1), D(2025, 6, 1), "Expired"),
            (3, D(2025, 1, 1), D(2025, 2, 1), "Expired")]
    hist = spark.createDataFrame(rows, "listing_id long, effective_date date, expire_date date, current_flag string")
    got = {r.listing_id: r.overlaps for r in maintenance.history_validity(hist).collect()}
    assert got == _brute_overlaps(hist.toPandas()) == {1: 1, 2: 3, 3: 0}
    real = reports.listing_scd2_apply(spark, sample("sf0.01"))
    got = {r.listing_id: r.overlaps for r in maintenance.history_validity(real).collect()}
    assert got == _brute_overlaps(real.toPandas())


def test_late_load_appends_with_new_ids(spark):
    wh = Warehouse.shared(spark, sample("sf0.01"))
    before = wh.table("booking_fact").count()
    maint = wh.fork("test-late")
    versions = maintenance.listing_scd2_apply(maint)
    late = maintenance.load_late_bookings(maint, versions)
    n_late = late.count()
    assert n_late > 0
    after = maint.table("booking_fact")
    assert after.count() == before + n_late
    assert after.select("booking_id").distinct().count() == before + n_late
    assert wh.table("booking_fact").count() == before  # the shared warehouse is unchanged


def test_incremental_reviews_equal_full_build(spark, scratch):
    wh = Warehouse.shared(spark, sample("sf0.01"))
    reviews = distinct_reviews(wh)
    path = f"{scratch}/review_fact"
    parsed = F.try_to_date("date", "yyyy-MM-dd")
    runs = [reviews.filter(parsed < F.lit(dt.date(2020, 1, 1))), reviews.filter(parsed < F.lit(dt.date(2023, 1, 1))),
            reviews, reviews]
    sizes = []
    for run in runs:
        maintenance.append_new_reviews(wh, run, path)
        sizes.append(spark.read.parquet(path).count())
    assert sizes[-1] == sizes[-2]  # a repeated run adds nothing
    cols = ["review_id", "listing_id", "date", "reviewer_id", "review_scores_rating"]
    got = spark.read.parquet(path).select(*cols)
    want = wh.table("review_fact").select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_appends_leave_shared_table_files_alone(spark):
    wh = Warehouse.shared(spark, sample("sf0.01"))
    base = wh.folders("booking_fact")
    maint = wh.fork("test-append")
    extra = wh.table("booking_fact").limit(3)
    maint.append("booking_fact", extra)
    maint.append("booking_fact", extra)
    assert maint.folders("booking_fact")[0] == base[0]
    assert len(maint.folders("booking_fact")) == len(base) + 2
    assert maint.table("booking_fact").count() == wh.table("booking_fact").count() + 6
    assert wh.folders("booking_fact") == base


def test_facts_with_validity_on_hand_rows(spark):
    D = dt.date
    facts = spark.createDataFrame(
        [(1, 10, D(2025, 3, 2), "f", 80, 100), (2, 10, D(2025, 5, 2), "f", 95, 101),
         (3, 11, D(2025, 3, 2), "t", 50, 102), (4, 10, D(2025, 5, 2), "t", 95, 101)],
        "booking_id long, listing_id long, date date, available string, sale_total int, listing_dim_id long")
    history = spark.createDataFrame(
        [(100, D(2025, 3, 1), D(2025, 4, 30), "Expired"), (101, D(2025, 5, 1), D(9999, 12, 31), "Current")],
        "listing_dim_id long, effective_date date, expire_date date, current_flag string")
    rows = maintenance.facts_with_validity(facts, history).collect()
    assert [r.booking_id for r in rows] == [4, 2, 3, 1]
    by_id = {r.booking_id: r for r in rows}
    assert by_id[1].current_flag == "Expired" and by_id[2].expire_date == D(9999, 12, 31)
    assert by_id[3].effective_date is None  # a fact whose version is missing stays, with no range


def test_facts_with_validity_are_sorted_in_parts_of_bounded_size(spark):
    # Made up: 4,000 listings with a fact for each day of a year, every other listing's version missing.
    facts = spark.range(4000 * 365).selectExpr(
        "id as booking_id", "id div 365 as listing_id", "date_add(date'2025-03-01', cast(id % 365 as int)) as date",
        "'f' as available", "80 as sale_total", "id div 365 as listing_dim_id")
    history = spark.range(0, 4000, 2).selectExpr(
        "id as listing_dim_id", "date'2025-03-01' as effective_date", "date'9999-12-31' as expire_date", "'Current' as current_flag")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        out = maintenance.facts_with_validity(facts, history)
        parts = (out.withColumn("part", F.spark_partition_id()).groupBy("part")
                 .agg(F.count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last")).orderBy("part").collect())
        plain = facts.join(history, "listing_dim_id", "left").select(out.columns)
        digest = [F.count("*"), F.sum(F.xxhash64(*out.columns).cast("decimal(38,0)"))]
        assert out.agg(*digest).first() == plain.agg(*digest).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert max(p.n for p in parts) < 1_000_000
    assert all(newer.first >= older.last for newer, older in zip(parts, parts[1:]))


def test_fact_check_covers_every_fact(spark):
    src = sample("sf0.01")
    wh = Warehouse.shared(spark, src)
    out = reports.scd2_fact_check(spark, src)
    n = out.count()
    assert n > wh.table("booking_fact").count()  # the late rows are in
    assert out.select("booking_id").distinct().count() == n
    assert out.filter(F.col("effective_date").isNull()).count() == 0
    late = out.filter(F.col("effective_date") > F.lit(wh.as_of))
    assert late.count() > 0
    assert late.filter((F.col("date") < F.col("effective_date")) | (F.col("current_flag") != "Current")).count() == 0


def _scans(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]


def test_late_load_reads_only_the_feed_s_folders(spark):
    wh = Warehouse.shared(spark, sample("sf0.01"))
    feed = maintenance.listing_feed(wh).limit(1)
    scan, = [s for s in _scans(maintenance.held_back_bookings(wh, feed)) if "booking_fact" in s]
    assert "listing_bucket" in scan.split("PartitionFilters")[1].split("]")[0]


def test_daily_bookings_read_the_fact_once(spark):
    assert len(_scans(reports.daily_bookings_a(spark, sample("sf0.01")))) == 1
