"""Free nights that nobody can book, because the gap between two bookings is shorter than the minimum stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd, price_full_amount
from roomledger.sources.tables import read_source


def gaps_between_bookings(calendar: DataFrame) -> DataFrame:
    """Runs of free days with a booked day right before and right after, and what their days cost at least.

    The calendar is reduced to one row per listing and day first, so a listing's window holds its days and no more.
    """
    free = F.bool_or(F.col("available") == "t") & ~F.coalesce(F.bool_or(F.col("available") == "f"), F.lit(False))
    days = (calendar.withColumn("date", parse_ymd("date")).where("date is not null").groupBy("listing_id", "date")
            .agg(F.coalesce(free, F.lit(False)).alias("free"), F.coalesce(F.bool_or(F.col("available") == "f"), F.lit(False)).alias("booked"),
                 F.min("minimum_nights").alias("minimum_nights"), F.min(price_full_amount("price")).alias("price")))
    by_day = Window.partitionBy("listing_id").orderBy("date")

    def booked_beside(shift: int):
        beside = F.lag(F.struct("date", "booked"), shift).over(by_day)
        return F.coalesce((beside["date"] == F.date_sub("date", shift)) & beside["booked"], F.lit(False))

    days = days.withColumns({"before": booked_beside(1), "after": booked_beside(-1),
                             "run": F.date_sub("date", F.sum(F.col("free").cast("int")).over(by_day).cast("int"))}).where("free")
    runs = days.groupBy("listing_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("nights"),
        F.min_by("minimum_nights", "date").cast("int").alias("minimum_nights"), F.sum(F.coalesce("price", F.lit(0))).cast("long").alias("lost_revenue"),
        F.min_by("before", "date").alias("before"), F.max_by("after", "date").alias("after"))
    return runs.where("before and after").drop("run", "before", "after")


def unbookable_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between bookings with fewer nights than the minimum stay of their first day."""
    return gaps_between_bookings(read_source(spark, source_dir, "calendar_days")).where("nights < minimum_nights").select(
        "listing_id", "start_date", "end_date", "nights", "minimum_nights", "lost_revenue")
