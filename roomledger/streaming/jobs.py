"""The three streaming jobs (see the package docstring)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd
from roomledger.operators.scd import overwrite
from roomledger.plans.dims import HOST_ATTRS
from roomledger.plans.maintenance import latest_host_updates
from roomledger.sources.buckets import BucketedTable
from roomledger.sources.loaded_ids import absent_rows, mark_ids
from roomledger.sources.store import materialise, table_exists
from roomledger.sources.tables import listing_rows
from roomledger.streaming.common import ids_absent, stream_source, upsert_by_key


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def host_updates_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the host table current from the host change feed, one merge per micro-batch.

    State is the latest update per host (by updated_at); an older row can
    never replace a newer one, and repeats change nothing.  Each batch
    recomputes only the hosts it touches (their scraped rows overwritten by
    their latest update) and rewrites only the buckets they lie in.  The result equals applying the whole feed at once,
    whatever the split into batches and the arrival order.
    """
    scraped_path = f"{out_dir}/scraped"
    if table_exists(spark, scraped_path):  # a restart reuses the base written by the first start
        scraped = spark.read.parquet(scraped_path)
    else:
        scraped = materialise(listing_rows(spark, source_dir).select("host_id", *HOST_ATTRS).distinct(),
                              scraped_path)
    latest, hosts = (BucketedTable(spark, f"{out_dir}/{name}", ["host_id"]) for name in ("latest", "hosts"))
    if not hosts.committed(-1):
        hosts.write(-1, scraped)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if hosts.committed(batch_id):
            return
        touched, buckets = batch.select("host_id").distinct(), hosts.touched(batch)
        # A replayed batch may find its own first table written; it starts again from the versions before it.
        previous = latest.current(before=batch_id, only=buckets)
        candidates = batch.select("host_id", *HOST_ATTRS, "updated_at")
        if previous is not None:
            candidates = candidates.unionByName(previous.join(touched, "host_id", "left_semi"))
        updates = latest_host_updates(candidates)
        latest.write(batch_id, upsert_by_key(previous, updates, ["host_id"]), buckets)
        rows = overwrite(scraped.join(touched, "host_id", "left_semi"), updates.drop("updated_at"), ["host_id"], HOST_ATTRS)
        kept = hosts.current(before=batch_id, only=buckets).join(touched, "host_id", "left_anti")
        hosts.write(batch_id, kept.unionByName(rows), buckets)

    stream = stream_source(spark, source_dir, "host_updates", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint", available_now)
    return hosts.current()


def calendar_stream_bookings(spark: SparkSession, source_dir: str, out_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Running (listings, booked_listings) per calendar date, in update mode.

    Streaming state holds one row per listing and month, with a bit for each day seen and each day booked.  Repeats and
    the multi-unit listing's many rows per day so count once, and they meet inside each map task.  Each micro-batch puts
    the listing-months that it changed into a table, and counts the days of their months anew.
    """
    stream = stream_source(spark, source_dir, "calendar_days", max_files_per_trigger)
    bit = F.expr("shiftleft(1L, day)")
    months = (stream.select("listing_id", "available", *_month_and_day()).groupBy("listing_id", "month")
              .agg(F.bit_or(bit).alias("seen"), F.bit_or(F.when(F.col("available") == "f", bit).otherwise(0)).alias("booked")))
    stored = BucketedTable(spark, f"{out_dir}/months", ["month"])
    sink = BucketedTable(spark, f"{out_dir}/result", ["date"], buckets=1)  # a row per day

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            return
        changed = materialise(batch, f"{out_dir}/_stage/{batch_id}-{uuid.uuid4().hex[:8]}")
        buckets = stored.touched(changed)
        stored.write(batch_id, upsert_by_key(stored.current(before=batch_id, only=buckets), changed, ["listing_id", "month"]), buckets)
        counts = _listings_per_day(stored.current(before=batch_id + 1, only=buckets))
        sink.write(batch_id, upsert_by_key(sink.current(before=batch_id), counts, ["date"]))

    _run(months.writeStream.outputMode("update").foreachBatch(upsert), f"{out_dir}/_checkpoint",
         available_now)
    current = sink.current()
    return current if current is not None else spark.createDataFrame(
        [], "date string, listings bigint, booked_listings bigint")


_WHOLE = 60  # the day of a date that does not end in one; its month is the whole text


def _month_and_day() -> list[Column]:
    """A date's text cut in two: all but the day, and the day as a number below 64."""
    has_day = F.col("date").rlike(r"[0-5][0-9]\z")
    return [F.when(has_day, F.expr("left(date, length(date) - 2)")).otherwise(F.col("date")).alias("month"),
            F.when(has_day, F.expr("right(date, 2)").cast("int")).otherwise(_WHOLE).alias("day")]


def _listings_per_day(months: DataFrame) -> DataFrame:
    days = F.broadcast(months.sparkSession.range(_WHOLE + 1).select(F.col("id").cast("int").alias("day")))
    counts = (months.join(days, F.expr("(shiftright(seen, day) & 1) = 1")).groupBy("month", "day")
              .agg(F.count("*").alias("listings"), F.count_if(F.expr("(shiftright(booked, day) & 1) = 1")).alias("booked_listings")))
    date = F.when(F.col("day") == _WHOLE, F.col("month")).otherwise(F.concat("month", F.lpad(F.col("day").cast("string"), 2, "0")))
    return counts.select(date.alias("date"), "listings", "booked_listings")


def review_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Append typed, de-duplicated reviews; quarantine rows with bad dates.

    De-duplication across batches uses the review table itself (bitmaps of
    its ids, and a look-up where they leave a doubt), not streaming state, so late rows are accepted whatever their
    delay and the state never grows outside the table.  Each batch's append
    is one all-or-nothing write; a replayed batch finds its ids present.
    """
    table = f"{out_dir}/reviews"
    quarantine, marks = f"{out_dir}/quarantine", f"{out_dir}/review_ids"

    def existing(path: str):
        return spark.read.parquet(path) if table_exists(spark, path) else None

    def ingest(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("_date", parse_ymd("date"))
        good = (typed.filter(F.col("_date").isNotNull()).dropDuplicates(["id"])
                .select("id", "listing_id", F.col("_date").alias("date"), "reviewer_id", "reviewer_name",
                        "comments"))
        bad = typed.filter(F.col("_date").isNull()).drop("_date").dropDuplicates(["id"])
        loaded = existing(table)
        good = absent_rows(spark, good, "id", loaded if loaded is None else loaded.select("id"), marks).persist()
        bad = ids_absent(bad, existing(quarantine), "id")
        mark_ids(good, "id", marks)
        good.write.mode("append").parquet(table)
        good.unpersist()
        bad.write.mode("append").parquet(quarantine)

    stream = stream_source(spark, source_dir, "guest_reviews", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(ingest), f"{out_dir}/_checkpoint", available_now)
    out = existing(table)
    return out if out is not None else spark.createDataFrame(
        [], "id bigint, listing_id bigint, date date, reviewer_id bigint, reviewer_name string, comments string")
