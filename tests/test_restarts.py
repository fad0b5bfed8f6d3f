"""Jobs stopped half-way and started again, and input that must not get lost."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomledger.operators.scd import versioned_apply
from roomledger.plans import maintenance, models
from roomledger.plans.maintenance import apply_listing_history
from roomledger.plans.warehouse import Warehouse
from roomledger.session import build_session
from roomledger.sources.buckets import BucketedTable
from roomledger.sources.tables import SOURCE_NAMES, read_source
from roomledger.streaming import jobs
from tests.conftest import sample

HOST_COLUMNS = ["host_id", "host_name", "host_is_superhost", "host_response_time"]
FEED_SCHEMA = ("listing_id long, name string, property_type string, room_type string, price int, accommodates string, "
               "amenities string, description string, effective_date date")


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _source(spark, folder, **changed):
    """A copy of the smallest sample in which some tables are changed."""
    for name in SOURCE_NAMES:
        table = read_source(spark, sample("sf0.001"), name)
        changed.get(name, lambda df: df)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_host_stream_stopped_between_its_two_tables(spark, scratch, monkeypatch):
    source = sample("sf0.01")
    expected = _rows(maintenance.host_scd1_apply(Warehouse(spark, source)), HOST_COLUMNS)
    write = BucketedTable.write

    def stop(table, number, *rest):
        if table.folder.endswith("/hosts") and number >= 0:
            raise RuntimeError("stopped for the test")
        write(table, number, *rest)

    monkeypatch.setattr(BucketedTable, "write", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.host_updates_stream(spark, source, f"{scratch}/out")
    monkeypatch.undo()
    assert _rows(jobs.host_updates_stream(spark, source, f"{scratch}/out"), HOST_COLUMNS) == expected


def _listing(listing_id, day):
    return listing_id, f"Flat {listing_id}", "apt", "whole", 50, "2", "[]", "d", day


def test_listing_history_after_a_stopped_commit_and_with_late_rows(spark, scratch):
    feed = spark.createDataFrame([_listing(1, dt.date(2025, 5, 1)), _listing(2, dt.date(2025, 6, 1))], FEED_SCHEMA)
    base = spark.createDataFrame([], "listing_dim_id long, " + FEED_SCHEMA + ", expire_date date, current_flag string")
    base = base.select("listing_dim_id", "listing_id", *maintenance.VERSION_TRACKED, "effective_date", "expire_date", "current_flag")
    apply_listing_history(spark, base, feed, scratch, max_batches=1)
    # What a stop inside the write of a commit record leaves: a folder with nothing committed in it.
    spark.range(1).write.parquet(f"{scratch}/_commits/2025-06-01/_temporary/0")
    assert _rows(apply_listing_history(spark, base, feed, scratch), ["listing_id"]) == [(1,), (2,)]
    for day in (dt.date(2025, 4, 1), dt.date(2025, 5, 1)):
        late = feed.union(spark.createDataFrame([_listing(3, day)], FEED_SCHEMA))
        with pytest.raises(ValueError, match="new rows"):
            apply_listing_history(spark, base, late, scratch)
    replaced = feed.where("listing_id = 2").union(spark.createDataFrame([_listing(4, dt.date(2025, 5, 1))], FEED_SCHEMA))
    with pytest.raises(ValueError, match="2025-05-01"):  # as many rows as before, but another listing
        apply_listing_history(spark, base, replaced, scratch)


def test_a_batch_leaves_other_buckets_as_they_are(spark, scratch):
    days = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    feed = spark.createDataFrame([_listing(i, days[0]) for i in range(200)] + [_listing(i, days[1])[:4] + (60, *_listing(i, days[1])[5:]) for i in range(5)], FEED_SCHEMA)
    base = spark.createDataFrame([], "listing_dim_id long, " + FEED_SCHEMA + ", expire_date date, current_flag string")
    before = set(apply_listing_history(spark, base, feed, scratch, max_batches=1).inputFiles())
    after = apply_listing_history(spark, base, feed, scratch)
    assert after.count() == 205 and after.where("current_flag = 'Current'").count() == 200
    table = BucketedTable(spark, scratch, ["listing_id"])
    touched = table.touched(feed.where(F.col("effective_date") == F.lit(days[1])))
    assert 0 < len(touched) <= 5
    assert {f.split("_bucket=")[1].split("/")[0] for f in before - set(after.inputFiles())} == {str(b) for b in touched}


def test_unusual_source_rows_are_not_lost(spark, scratch):
    free = 5 * 10**9  # a held-out listing that costs nothing

    def with_free_listing(df):
        return df.union(df.where("city is not null and country is not null").limit(1).withColumns({"id": F.lit(free), "price": F.lit("$0.00")}))

    def with_blocked_days(df):
        return df.withColumn("available", F.when(F.col("date") == "2025-05-05", "blocked").otherwise(F.col("available")))

    def with_misfit(df):
        return df.union(df.limit(1).withColumns({"listing_id": F.lit(free), "accommodates": F.lit("two")}))

    wh = Warehouse(spark, _source(spark, f"{scratch}/source", listings_a=with_free_listing, calendar_days=with_blocked_days,
                                  listing_updates=with_misfit))
    assert wh.table("booking_fact").where("date = '2025-05-05'").select("available").distinct().collect() == [("blocked",)]
    assert [r.price_full for r in models.price_factor_model(wh).where(F.col("id") == free).collect()] == [0]
    good = maintenance.conform_updates(wh)
    assert good.where(F.col("listing_id") == free).count() == 0
    assert [r.listing_id for r in wh.table("listing_updates_quarantine").collect()] == [free]


def test_a_running_session_keeps_its_settings(spark):
    before = {k: v for k, v in spark.conf.getAll.items()}
    assert build_session("local[2]", shuffle_partitions=3) is spark
    assert {k: v for k, v in spark.conf.getAll.items()} == before


def test_many_feed_dates_take_few_jobs_and_keep_each_version(spark, scratch):
    days = [dt.date(2025, 5, 1) + dt.timedelta(n) for n in range(40)]
    # Made-up feed: three listings take turns in changing their price, the third is new.
    feed = spark.createDataFrame([(n % 3, "Flat", "apt", "whole", n, "2", "[]", "d", day) for n, day in enumerate(days)], FEED_SCHEMA)
    versions = spark.createDataFrame([_listing(i, dt.date(2025, 3, 1)) for i in (0, 1, 7)], FEED_SCHEMA).withColumns(
        {"listing_dim_id": F.col("listing_id") + 1, "expire_date": F.lit(dt.date(9999, 12, 31)), "current_flag": F.lit("Current")})
    base = versions.select("listing_dim_id", "listing_id", *maintenance.VERSION_TRACKED, "effective_date", "expire_date", "current_flag")
    columns = base.columns[1:]
    spark.sparkContext.setJobGroup(scratch, "feed dates")
    final = apply_listing_history(spark, base, feed, scratch)
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch))
    assert jobs_run < 2 * len(days)
    for day in (days[0], days[4], days[-1]):
        expected = versioned_apply(base, feed.where(F.col("effective_date") <= F.lit(day)), "listing_id", maintenance.VERSION_TRACKED,
                                   "listing_dim_id", f"{scratch}/expected-{day}")
        stored = BucketedTable(spark, scratch, ["listing_id"]).current(before=day.toordinal() + 1)
        named = {r.listing_id for r in stored.collect()}
        assert _rows(stored, columns) == [r for r in _rows(expected, columns) if r[0] in named]
        assert named == {n % 3 for n, d in enumerate(days) if d <= day} or named == {0, 1, 2}
    assert _rows(final, columns) == _rows(expected, columns)
    folders = {folder for record in BucketedTable(spark, scratch, ["listing_id"]).records() for folder in record["folders"] if folder}
    assert len(folders) <= 3  # one for each bucket that has a listing, not one for each date
