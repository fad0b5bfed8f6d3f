"""Streaming jobs over tables split into several files: any arrival order and
a restart from the checkpoint give the batch result."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.sources.tables import read_source
from roomledger.streaming import jobs
from tests.conftest import sample
from tests.oracle import assert_same_rows, duck
from roomledger.oracle import oracle_queries


def _split_source(spark, src, name, out_folder, parts, key, reverse=False):
    """Write ``name`` as several files, ordered by ``key`` (newest first when reverse)."""
    df = read_source(spark, src, name)
    order = F.col(key).desc() if reverse else F.col(key).asc()
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out_folder}/{name}.parquet/part{p:02d}")
    return out_folder


def _fixed(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_host_stream_any_order_and_restart(spark, scratch):
    src = sample("sf0.1")
    expected = _fixed(reports.host_scd1_apply(spark, src), ["host_id", "host_name", "host_is_superhost",
                                                            "host_response_time"])
    folder = _split_source(spark, src, "host_updates", f"{scratch}/src", 4, "updated_at", reverse=True)
    # listing files stay where they are; the stream reads the split feed
    for name in ("listings_a", "listings_b"):
        read_source(spark, src, name).write.parquet(f"{folder}/{name}.parquet")
    out = jobs.host_updates_stream(spark, folder, f"{scratch}/out", max_files_per_trigger=1)
    assert _fixed(out, ["host_id", "host_name", "host_is_superhost", "host_response_time"]) == expected
    again = jobs.host_updates_stream(spark, folder, f"{scratch}/out", max_files_per_trigger=1)
    assert _fixed(again, ["host_id", "host_name", "host_is_superhost", "host_response_time"]) == expected


def test_calendar_stream_counts(spark, scratch):
    src = sample("sf0.01")
    folder = _split_source(spark, src, "calendar_days", f"{scratch}/src", 3, "listing_id")
    out = jobs.calendar_stream_bookings(spark, folder, f"{scratch}/out", max_files_per_trigger=1)
    expected = duck(src).execute(oracle_queries()["calendar_stream_bookings"]).df()
    assert_same_rows(out.select("date", "listings", "booked_listings"), expected)


def test_calendar_stream_keeps_a_row_per_listing_and_month(spark, scratch):
    # Made-up calendar: two listings, every day of two months, some rows twice, and dates without a day.
    rows = [(listing, f"2025-{m:02d}-{d:02d}", "f" if d % 2 else "t") for listing in (1, 2) for m in (3, 5) for d in range(1, 31)]
    rows += [(1, "2025-03-02", "f"), (1, "2025-03-02", "f"), (3, "soon", "t"), (3, "2025-03-99", "f"), (3, "2025-03-05 ", "f")]
    calendar = spark.createDataFrame(rows, "listing_id long, date string, available string")
    for part, half in enumerate((calendar.where("listing_id = 1"), calendar.where("listing_id > 1"))):
        half.coalesce(1).write.parquet(f"{scratch}/src/calendar_days.parquet/part{part}")
    out = jobs.calendar_stream_bookings(spark, f"{scratch}/src", f"{scratch}/out", max_files_per_trigger=1)
    expected = calendar.groupBy("date").agg(F.count_distinct("listing_id"), F.count_distinct(F.when(F.col("available") == "f", F.col("listing_id"))))
    assert sorted(map(tuple, out.select("date", "listings", "booked_listings").collect())) == sorted(map(tuple, expected.collect()))
    assert spark.read.format("statestore").load(f"{scratch}/out/_checkpoint").count() == 7


def test_review_stream_dedup_and_late_rows(spark, scratch):
    src = sample("sf0.01")
    folder = _split_source(spark, src, "guest_reviews", f"{scratch}/src", 3, "id", reverse=True)
    out = jobs.review_stream_ingest(spark, folder, f"{scratch}/out", max_files_per_trigger=1)
    expected = duck(src).execute(oracle_queries()["ingest_reviews"]).df()
    assert_same_rows(out, expected)
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine")
    bad_dates = read_source(spark, src, "guest_reviews").filter(
        ~F.coalesce(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))).select("id").distinct()
    assert quarantined.select("id").distinct().count() == bad_dates.count()
