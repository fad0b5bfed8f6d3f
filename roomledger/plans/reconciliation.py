"""Accounts for every source row on its way into the facts, so that no lost or multiplied row goes unnoticed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd
from roomledger.plans.dims import listing_rows
from roomledger.plans.facts import listing_score_rows, time_dim_small
from roomledger.plans.warehouse import Warehouse
from roomledger.plans.worksheets import known_places


def _fates(source: str, rows: DataFrame, n: Column, fate: Column) -> DataFrame:
    """Rows per fate, and the fact rows that the loaded ones make: ``makes`` each."""
    return (rows.groupBy(F.lit(source).alias("source"), fate.alias("fate"))
            .agg(F.sum(n).cast("long").alias("rows"), F.sum(F.when(fate == "loaded", n * F.coalesce("makes", F.lit(0))).otherwise(0)).cast("long").alias("fact_rows")))


def calendar_fates(wh: Warehouse) -> DataFrame:
    """(source, fate, rows, fact_rows) of the calendar; rows are counted per listing before they meet anything else."""
    rows = wh.source("calendar_days").select("listing_id", "available", parse_ymd("date").alias("date"))
    months = (rows.groupBy("listing_id", "available", F.trunc("date", "month").alias("month"))
              .agg(F.count("*").alias("n"), F.bit_count(F.bit_or(F.expr("shiftleft(1, day(date) - 1)"))).alias("kept")))
    days = months.groupBy("listing_id", "available").agg(
        F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).alias("bad_date"), F.sum(F.coalesce("kept", F.lit(0))).alias("kept"),
        F.sum(F.when(F.col("month").isNotNull(), F.col("n") - F.col("kept")).otherwise(0)).alias("repeat"))
    listings = listing_rows(wh).select(F.col("id").alias("listing_id"), F.lit(True).alias("known")).distinct()
    placed = known_places(wh).select(F.col("id").alias("listing_id"), F.lit(True).alias("placed")).distinct()
    makes = wh.table("listing_attributes").groupBy("listing_id", "available").agg(F.count("*").alias("makes"))
    days = days.join(listings, "listing_id", "left").join(placed, "listing_id", "left").join(makes, ["listing_id", "available"], "left")
    fate = F.when(F.col("known").isNull(), "unknown_listing").when(F.col("placed").isNull(), "no_location").otherwise("loaded")
    each = F.inline(F.array(*[F.struct(f.alias("fate"), F.col(n).alias("n")) for f, n in (
        (F.lit("bad_date"), "bad_date"), (F.lit("repeat"), "repeat"), (fate, "kept"))]))
    return _fates("calendar_days", days.select("makes", each).where("n > 0"), F.col("n"), F.col("fate"))


def review_fates(wh: Warehouse) -> DataFrame:
    """(source, fate, rows, fact_rows) of the reviews; rows that share an id are copies."""
    reviews = wh.source("guest_reviews").groupBy("id").agg(F.count("*").alias("n"), F.first("listing_id").alias("listing_id"), F.first(parse_ymd("date")).alias("date"))
    makes = listing_score_rows(wh).groupBy(F.col("id").alias("listing_id")).agg(F.count("*").alias("makes"))
    days = time_dim_small(wh).select("date", F.lit(True).alias("day"))
    reviews = reviews.join(makes, "listing_id", "left").join(days, "date", "left")
    fate = F.when(F.col("makes").isNull(), "unknown_listing").when(F.col("day").isNull(), "unknown_day").otherwise("loaded")
    bad = F.col("date").isNull()
    each = F.inline(F.array(F.struct(F.when(bad, "bad_date").otherwise(fate).alias("fate"), F.when(bad, F.col("n")).otherwise(1).alias("n")),
                            F.struct(F.lit("repeat").alias("fate"), F.when(bad, 0).otherwise(F.col("n") - 1).alias("n"))))
    return _fates("guest_reviews", reviews.select("makes", each).where("n > 0"), F.col("n"), F.col("fate"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of the calendar's and the reviews' rows; an error where the sums don't match the files and facts."""
    wh = Warehouse.shared(spark, source_dir)
    report = calendar_fates(wh).unionByName(review_fates(wh))
    found = report.collect()  # a few rows per source
    for source, fact in (("calendar_days", "booking_fact"), ("guest_reviews", "review_fact")):
        told = [(r["rows"], r["fact_rows"]) for r in found if r["source"] == source]
        counted = wh.source(source).count(), wh.table(fact).count()
        if tuple(map(sum, zip(*told, strict=True))) != counted and (told or any(counted)):
            raise ValueError(f"{source}: rows and facts are {counted}, accounted for are {told}")
    return spark.createDataFrame(found, report.schema)
