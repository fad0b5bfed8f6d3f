"""Single-operator views over the sources: projections, recodes, filters,
distinct, unions, null-safe joins, previews, staging sets and dense keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd, price_first_run, price_full_amount, recode
from roomledger.operators.keys import with_dense_key
from roomledger.operators.relational import join_null_safe, project_existing, rename_columns
from roomledger.plans.dims import HOST_ATTRS, listing_hosts, listing_rows
from roomledger.plans.facts import distinct_reviews
from roomledger.plans.warehouse import Warehouse

DATE_RENAMES = {"date_key": "time_id", "full_date": "date", "day_num_in_month": "day", "month_name": "month"}
SUPERHOST_LABELS = {"t": "Superhost", "f": "Not superhost"}
INSTANT_LABELS = {"t": "Instant bookable", "f": "Not instant bookable"}


def price_parse(wh: Warehouse) -> DataFrame:
    return listing_rows(wh).select("id", "price", price_first_run("price").alias("price_first"),
                                   price_full_amount("price").alias("price_full"))


def location_columns_of_b(wh: Warehouse) -> DataFrame:
    return project_existing(wh.source("listings_b"),
                            ["id", "country", "city", "neighbourhood_cleansed", "host_location"])


def renamed_date_rows(wh: Warehouse) -> DataFrame:
    return rename_columns(wh.source("date_rows"), DATE_RENAMES).select("time_id", "date", "day", "month", "year")


def calendar_with_listing(wh: Warehouse) -> DataFrame:
    cal = wh.source("calendar_days")
    lst = wh.source("listings_a").select(F.col("id").alias("_lid"), F.col("name").alias("listing_name"),
                                         F.col("price").alias("listing_price"))
    return cal.join(lst, cal["listing_id"] == lst["_lid"]).select(*[cal[c] for c in cal.columns],
                                                                  "listing_name", "listing_price")


def recode_flags(wh: Warehouse) -> DataFrame:
    return listing_rows(wh).select("id", "host_is_superhost",
                                   recode("host_is_superhost", SUPERHOST_LABELS).alias("superhost_label"),
                                   "instant_bookable",
                                   recode("instant_bookable", INSTANT_LABELS).alias("instant_label"))


def calendar_of_listing(wh: Warehouse, listing_id: int = 4242017) -> DataFrame:
    return wh.source("calendar_days").filter(F.col("listing_id") == listing_id)


def distinct_review_rows(wh: Warehouse) -> DataFrame:
    return wh.source("guest_reviews").distinct()


def stacked_listings(wh: Warehouse) -> DataFrame:
    return listing_rows(wh).select("source", "id", "country", "city", "host_location", "name", "price", "host_id")


def listing_host_keys(wh: Warehouse) -> DataFrame:
    return join_null_safe(listing_hosts(listing_rows(wh)), wh.table("host_dim"), HOST_ATTRS)


def listing_version_match(wh: Warehouse) -> DataFrame:
    rows = listing_rows(wh).select(
        "id", "name", "property_type", "room_type", price_first_run("price").alias("price_int"),
        F.col("accommodates").cast("string").alias("accommodates"), "amenities", "description")
    dim = wh.table("listing_dim").select("listing_dim_id", F.col("listing_id").alias("id"), "name",
                                         "property_type", "room_type", F.col("price").alias("price_int"),
                                         "accommodates", "amenities", "description")
    keys = ["id", "name", "property_type", "room_type", "price_int", "accommodates", "amenities", "description"]
    out = join_null_safe(rows, dim, keys, "left")
    return out.select("id", "name", "price_int", F.col("listing_dim_id").isNotNull().alias("matched"),
                      "listing_dim_id")


def reviews_with_day(wh: Warehouse) -> DataFrame:
    reviews = wh.source("guest_reviews").withColumn("_d", parse_ymd("date"))
    days = F.broadcast(wh.table("time_dim").select(F.col("date").alias("_d"), "time_id", "month", "year"))
    return reviews.join(days, "_d").select("id", "listing_id", "time_id", "month", "year")


def first_listings(wh: Warehouse, n: int = 5) -> DataFrame:
    return (wh.source("listings_a").select("id", "name", "price")
            .orderBy(F.col("id").asc(), F.col("name").asc_nulls_first(), F.col("price").asc_nulls_first())
            .limit(n))


def review_keys(wh: Warehouse) -> DataFrame:
    """Dense review keys 1..N ordered by review date (bad dates last), then id."""
    rows = (wh.source("guest_reviews").select("id", "listing_id", "date").distinct()
            .select("id", "listing_id", parse_ymd("date").alias("_d")))
    keyed = with_dense_key(rows, "review_key", wh.stage_path("review_keys"),
                           order=[F.col("_d").asc_nulls_last(), F.col("id").asc()])
    return wh.put("review_keys", keyed.select("review_key", "id", "listing_id"))


def listing_staging(wh: Warehouse) -> DataFrame:
    return listing_rows(wh).select("id", "name", "host_id", "country", "city", "host_location",
                                   "neighbourhood_cleansed", "price", price_first_run("price").alias("price_int"),
                                   "review_scores_rating")


def review_staging(wh: Warehouse) -> DataFrame:
    reviews = distinct_reviews(wh).withColumn("review_date", parse_ymd("date"))
    days = F.broadcast(wh.table("time_dim").select(F.col("date").alias("review_date"), "time_id"))
    return reviews.join(days, "review_date", "left").select("id", "listing_id", "reviewer_id", "review_date",
                                                            "time_id")
