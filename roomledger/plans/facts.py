"""Fact builds: booking fact (listing x day x availability state), its
preparation table, the review fact and the monthly revenue fact.

Scale plan for the booking fact, the largest table:

* the calendar is reduced to one row per listing, availability state and
  month first, with a bit for each day.  Repeats, and one multi-unit listing's
  many rows per day, meet inside each map task, and a month travels as one row
  through every shuffle;
* everything else the fact needs (booking rules, host, location, listing
  version and every foreign key) is resolved on the listing-sized side,
  crossed with the two availability states, *before* the big join;
* the one big join is then months x listing attributes on
  (listing_id, available).  Adaptive execution broadcasts the listing side
  when its measured size is small and otherwise sort-merges it, splitting
  skewed partitions;
* months are dealt to the fact's folders and sorted there, and only the task
  that writes a folder turns them into days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd, price_first_run
from roomledger.operators.relational import join_null_safe
from roomledger.plans.dims import (
    HOST_ATTRS,
    PROFILE_ATTRS,
    VERSION_ATTRS,
    listing_hosts,
    listing_locations,
    listing_profiles,
    listing_rows,
    property_stage,
)
from roomledger.plans.warehouse import Warehouse, table_builder
from roomledger.sources.store import materialise


def by_month(days: DataFrame) -> DataFrame:
    """Rows (listing_id, date, available) as one per listing, state and month: ``days`` has a bit for each day."""
    bit = F.expr("shiftleft(1, day(date) - 1)")
    return (days.where("date is not null").groupBy("listing_id", "available", F.trunc("date", "month").alias("first_day"))
            .agg(F.bit_or(bit).alias("days")))


def calendar_months(wh: Warehouse) -> DataFrame:
    """The calendar's readable dates by month (see :func:`by_month`)."""
    return by_month(wh.source("calendar_days").select("listing_id", parse_ymd("date").alias("date"), "available"))


def calendar_triples(wh: Warehouse) -> DataFrame:
    """Distinct (listing_id, date, available) of calendar rows whose date parses."""
    days = calendar_months(wh).select("*", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("n"))
    return days.where(is_set("n")).select("listing_id", F.date_add("first_day", F.col("n")).alias("date"), "available")


def is_set(n: str) -> Column:
    return F.expr(f"(shiftright(days, {n}) & 1) = 1")


def time_dim_small(wh: Warehouse) -> DataFrame:
    """The day dimension, broadcast: it holds one row per calendar day of a fixed
    range (a few thousand rows) and does not grow with the data."""
    return F.broadcast(wh.table("time_dim"))


def listing_attributes(wh: Warehouse, profile_dim: DataFrame) -> DataFrame:
    """Per listing and availability state: every combination of booking rules,
    host, location and listing version, with all dimension keys resolved."""
    rows = listing_rows(wh)
    profiles = listing_profiles(rows)
    hosts = join_null_safe(listing_hosts(rows), wh.table("host_dim"), HOST_ATTRS)
    # Plain equality to the location dimension: a null part drops the row.
    locations = listing_locations(wh).join(
        wh.table("location_dim").select("location_id", "country", "city", "neighborhood"),
        ["country", "city", "neighborhood"])
    versions = wh.table("listing_dim").select(
        F.col("listing_id").alias("id"), "listing_dim_id", F.col("price").alias("sale_total"))
    attrs = profiles.join(hosts, "id").join(locations, "id").join(versions, "id")
    # The profile dimension holds each state the calendar gives these rules, so no state is named here.
    keyed = join_null_safe(attrs, profile_dim, [c for c in PROFILE_ATTRS if c != "available"])
    return keyed.withColumnRenamed("id", "listing_id")


@table_builder("listing_attributes")
def build_listing_attributes(wh: Warehouse) -> DataFrame:
    return listing_attributes(wh, wh.table("property_available"))


LISTING_BUCKETS = 8


def listing_bucket() -> Column:
    """The part of the booking fact that a listing's rows lie in."""
    return F.pmod(F.xxhash64("listing_id"), F.lit(LISTING_BUCKETS)).cast("int")


@table_builder("booking_fact", partition_by=["year", "listing_bucket"])
def build_booking_fact(wh: Warehouse) -> DataFrame:
    # The listing side is written first, so the planner knows its real size:
    # small, it is broadcast and the calendar keeps its own partitioning;
    # large, the join sort-merges on (listing_id, available).
    return booking_rows(wh, calendar_months(wh), wh.table("listing_attributes"))


def with_month(wh: Warehouse, days: DataFrame) -> DataFrame:
    """``days`` with the columns of the day dimension; its ``year`` is that of the date where the dimension lacks the day."""
    tdim = time_dim_small(wh).select("date", "time_id", "year", F.col("month").alias("month_name"), "day")
    return days.join(tdim, "date", "left").withColumn("year", F.coalesce("year", F.year("date")))


def booking_rows(wh: Warehouse, months: DataFrame, attributes: DataFrame) -> DataFrame:
    """Booking facts of calendar days by month, as they are written: each folder by as many tasks as
    its size asks for, however many read the calendar, and a listing's month in one run."""
    months = materialise(months, wh.stage_path("calendar_months"))
    # A few rows for each month of the calendar, and one for each day.
    days = materialise(with_month(wh, months.select("first_day").distinct().select(
        "first_day", F.explode(F.sequence("first_day", F.last_day("first_day"))).alias("date"))), wh.stage_path("days"))
    years = days.select("first_day", "year").distinct()
    rows = (months.join(attributes, ["listing_id", "available"]).join(F.broadcast(years), "first_day")
            .withColumn("listing_bucket", listing_bucket()))
    rows = rows.hint("rebalance", "year", "listing_bucket").sortWithinPartitions("year", "listing_bucket", "first_day")
    # Numbered ahead of the join with the days, which keeps the order only where something depends on it.
    rows = rows.withColumn("_run", F.monotonically_increasing_id())
    day = days.select(F.col("first_day").alias("_first_day"), F.col("year").alias("_year"), "date", "time_id", "month_name")
    fact = rows.join(F.broadcast(day), (F.col("first_day") == F.col("_first_day")) & (F.col("year") == F.col("_year"))
                     & is_set("day(date) - 1"))
    return fact.select(
        (F.col("_run") * 32 + F.dayofmonth("date")).alias("booking_id"), "listing_id", "date",
        F.coalesce("time_id", F.date_format("date", "yyyyMMdd").cast("int")).alias("time_id"),
        "year", "listing_bucket", "month_name", F.dayofmonth("date").alias("day"),
        "available", "minimum_nights", "maximum_nights", "instant_bookable",
        *HOST_ATTRS, "country", "city", "neighborhood", "sale_total",
        "listing_dim_id", "host_key", "location_id", "available_id")


def in_booking_folders(fact: DataFrame) -> DataFrame:
    """Stored booking facts dealt to their folders again, each by as many tasks as its size asks for."""
    return fact.hint("rebalance", "year", "listing_bucket").sortWithinPartitions("year", "listing_bucket", "date")


def facts_by_month(fact: DataFrame) -> DataFrame:
    """Stored booking facts with those of a month that differ only by the day as one row: ``days`` has a bit for each.

    Ids count up with the day within a listing's month, so what is left of them without the day is equal there.  Facts
    with other ids stay rows of their own.
    """
    same = [c for c in fact.columns if c not in ("booking_id", "date", "time_id", "day")]
    before = [(F.col(c) - F.dayofmonth("date")).alias(name)
              for c, name in (("booking_id", "_id_before"), ("time_id", "_time_before")) if c in fact.columns]
    return (fact.groupBy(*same, F.trunc("date", "month").alias("first_day"), *before)
            .agg(F.bit_or(F.expr("shiftleft(1, day(date) - 1)")).alias("days")))


def facts_by_day(months: DataFrame) -> DataFrame:
    """The facts that :func:`facts_by_month` has put together, sorted by folder as months, which are far fewer rows."""
    rows = months.hint("rebalance", "year", "listing_bucket").sortWithinPartitions("year", "listing_bucket", "first_day")
    # The order is kept only where something depends on it, here the number.
    rows = rows.withColumn("_run", F.monotonically_increasing_id())
    lengths = months.sparkSession.range(28, 32).select(
        F.col("id").cast("int").alias("_length"), F.explode(F.sequence(F.lit(1), F.col("id").cast("int"))).alias("day"))
    rows = rows.join(F.broadcast(lengths), (F.dayofmonth(F.last_day("first_day")) == F.col("_length")) & is_set("day - 1")
                     & (F.col("_run") >= 0))
    return (rows.withColumns({"booking_id": F.col("_id_before") + F.col("day"), "time_id": F.col("_time_before") + F.col("day"),
                              "date": F.date_add("first_day", F.col("day") - 1)})
            .drop("_id_before", "_time_before", "_length", "_run", "first_day", "days"))


BOOKING_FACT_COLUMNS = [
    "booking_id", "listing_id", "date", "available", "minimum_nights", "maximum_nights", "instant_bookable",
    *HOST_ATTRS, "country", "city", "neighborhood", "sale_total"]


@table_builder("booking_prep")
def build_booking_prep(wh: Warehouse) -> DataFrame:
    """Calendar days with availability profile, location (nulls kept) and host key."""
    stage = property_stage(wh).select("listing_id", "available", "available_id").distinct()
    rows = listing_rows(wh)
    hosts = join_null_safe(listing_hosts(rows), wh.table("host_dim"), HOST_ATTRS)
    locations = listing_locations(wh)
    per_listing = (locations.join(hosts.select("id", "host_name", "host_key"), "id")
                   .withColumnRenamed("id", "listing_id").distinct())
    columns = ["available", "available_id", "country", "city", "neighborhood", "host_name", "host_key"]
    # Each side holds a row once, and so does their join: the calendar's months needn't be told apart again.  The listing
    # side is written first, so that the months' tasks hold nothing but their one join.
    listings = materialise(stage.join(per_listing, "listing_id"), wh.stage_path("prep_listings"))
    months = (calendar_months(wh).join(listings, ["listing_id", "available"])
              .select("listing_id", *columns, "first_day", "days"))
    days = time_dim_small(wh).select("time_id", "date", F.trunc("date", "month").alias("first_day"))
    return months.join(F.broadcast(days), "first_day").where(is_set("day(date) - 1")).select("listing_id", "time_id", *columns)


def distinct_reviews(wh: Warehouse) -> DataFrame:
    """One row per review id: rows sharing an id are exact copies."""
    return wh.source("guest_reviews").dropDuplicates(["id"])


def listing_score_rows(wh: Warehouse) -> DataFrame:
    """Distinct listing rows with their version key and review scores."""
    rows = listing_rows(wh).drop("source").distinct()
    rows = rows.select(
        "id", "name", "property_type", "room_type", price_first_run("price").alias("price_int"),
        F.col("accommodates").cast("string").alias("accommodates"), "amenities", "description",
        "review_scores_accuracy", "review_scores_communication", "review_scores_rating")
    versions = wh.table("listing_dim").select(
        "listing_dim_id", F.col("listing_id").alias("id"), "name", "property_type", "room_type",
        F.col("price").alias("price_int"), "accommodates", "amenities", "description")
    keys = ["id", "name", "property_type", "room_type", "price_int", "accommodates", "amenities", "description"]
    return join_null_safe(rows, versions, keys, "left")


@table_builder("review_fact")
def build_review_fact(wh: Warehouse) -> DataFrame:
    return review_fact_rows(wh, distinct_reviews(wh))


def review_fact_rows(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    """Review fact rows of ``reviews`` (one row per review id): one per review and
    distinct listing row of its listing, scores from the listing row."""
    reviews = reviews.withColumn("date", parse_ymd("date"))
    reviews = reviews.join(time_dim_small(wh).select("date", "time_id"), "date")
    listings = listing_score_rows(wh).select(
        F.col("id").alias("listing_id"), "listing_dim_id", "name", "price_int",
        F.col("review_scores_accuracy").cast("int").alias("accuracy_raw"),
        F.col("review_scores_communication").cast("int").alias("communication_raw"),
        F.col("review_scores_rating").cast("int").alias("rating_raw"))
    fact = reviews.join(listings, "listing_id")
    return fact.select(
        F.col("id").alias("review_id"), "listing_id", "date", "time_id", "reviewer_id", "reviewer_name",
        F.coalesce("accuracy_raw", F.lit(0)).alias("review_scores_accuracy"),
        F.coalesce("communication_raw", F.lit(0)).alias("review_scores_communication"),
        F.coalesce("rating_raw", F.lit(0)).alias("review_scores_rating"),
        "accuracy_raw", "communication_raw", "rating_raw", "listing_dim_id", "name", "price_int")


REVIEW_FACT_COLUMNS = ["review_id", "listing_id", "date", "reviewer_id", "reviewer_name",
                       "review_scores_accuracy", "review_scores_communication", "review_scores_rating"]


def booked_facts(wh: Warehouse) -> DataFrame:
    return wh.table("booking_fact").filter(F.col("available") == "f")


@table_builder("booking_rev_fact")
def build_booking_rev_fact(wh: Warehouse) -> DataFrame:
    return monthly_revenue(wh, booked_facts(wh))


def monthly_revenue(wh: Warehouse, booked: DataFrame) -> DataFrame:
    """Booked revenue per listing, version price, month and booking rules."""
    # The version price equals the fact's sale_total at the first load.
    monthly = (booked
               .groupBy("listing_id", F.col("sale_total").alias("price"), F.col("month_name").alias("month"),
                        "year", "minimum_nights", "maximum_nights", "instant_bookable")
               .agg(F.sum("sale_total").alias("total_revenue")))
    months = F.broadcast(wh.table("month_dim"))
    return monthly.join(months, (monthly["month"] == months["date_month"]) & (monthly["year"] == months["date_year"]),
                        "left").drop("date_month", "date_year")


REV_FACT_COLUMNS = ["listing_id", "price", "month", "year", "minimum_nights", "maximum_nights",
                    "instant_bookable", "total_revenue"]
