"""Dimension builds: host, listing versions, reviewer, day, month,
availability profile (junk dimension) and location.

Every dimension is a distinct projection of the sources plus a dense
surrogate key 1..N from :func:`roomledger.operators.keys.with_dense_key`.
Distinct is a two-phase aggregation: duplicates collapse inside each map task
before the shuffle, so a host owning a twelfth of all listings, or a listing
holding a tenth of the calendar, never sends its repeats over the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd, price_first_run, whole_word
from roomledger.operators.keys import with_dense_key
from roomledger.operators.relational import join_null_safe
from roomledger.plans.warehouse import Warehouse, table_builder
from roomledger.sources.tables import stack_listings

FAR_FUTURE = dt.date(9999, 12, 31)
HOST_ATTRS = ["host_name", "host_is_superhost", "host_response_time"]
VERSION_ATTRS = ["name", "property_type", "room_type", "price", "accommodates", "amenities", "description"]
PROFILE_ATTRS = ["available", "minimum_nights", "maximum_nights", "instant_bookable"]
# The city of file A, and the city and country of file B: a listing row that
# does not name them is filled with its file's own place.
CITY_A = "Veldhaven"
CITY_B = "Sarossa"
COUNTRY_B = "Castemar"


def listing_rows(wh: Warehouse) -> DataFrame:
    """Both listing files stacked by column name (repeats kept)."""
    return stack_listings(wh.source("listings_a"), wh.source("listings_b"))


def listing_versions(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct listing descriptions with integer price and an open validity range."""
    return (rows.select(F.col("id").alias("listing_id"), "name", "property_type", "room_type",
                        price_first_run("price").alias("price"),
                        F.col("accommodates").cast("string").alias("accommodates"),
                        "amenities", "description")
            .distinct()
            .withColumns({"effective_date": F.lit(as_of), "expire_date": F.lit(FAR_FUTURE),
                          "current_flag": F.lit("Current")}))


def listing_profiles(rows: DataFrame) -> DataFrame:
    """Distinct booking rules of each listing: (id, minimum_nights, maximum_nights, instant_bookable)."""
    return rows.select("id", "minimum_nights", "maximum_nights", "instant_bookable").distinct()


def listing_hosts(rows: DataFrame) -> DataFrame:
    """Distinct host attribute triples of each listing."""
    return rows.select("id", *HOST_ATTRS).distinct()


def calendar_pairs(wh: Warehouse) -> DataFrame:
    """Distinct (listing_id, available) of the calendar."""
    return wh.source("calendar_days").select("listing_id", "available").distinct()


def location_a(listings_a: DataFrame, city: str = CITY_A) -> DataFrame:
    """City-A listing locations; a missing city is the file's city, country stays as stored."""
    return (listings_a.select("id", "country", F.coalesce("city", F.lit(city)).alias("city"),
                              F.col("neighbourhood_cleansed").alias("neighborhood"))
            .distinct())


def location_b(listings_b: DataFrame, city: str = CITY_B, country: str = COUNTRY_B) -> DataFrame:
    """City-B listing locations from the free-text host location, filled with the file's place."""
    return (listings_b.select(
        "id",
        F.coalesce(whole_word("host_location", country), F.lit(country)).alias("country"),
        F.coalesce(whole_word("host_location", city), F.lit(city)).alias("city"),
        F.col("neighbourhood_cleansed").alias("neighborhood"))
        .distinct())


def listing_locations(wh: Warehouse) -> DataFrame:
    """Location rows of every listing of both files: (id, country, city, neighborhood)."""
    return location_a(wh.source("listings_a")).unionByName(location_b(wh.source("listings_b")))


@table_builder("host_dim")
def build_host_dim(wh: Warehouse) -> DataFrame:
    hosts = listing_rows(wh).select(*HOST_ATTRS).distinct()
    return with_dense_key(hosts, "host_key", wh.stage_path("host_dim"))


@table_builder("listing_dim")
def build_listing_dim(wh: Warehouse) -> DataFrame:
    versions = listing_versions(listing_rows(wh), wh.as_of)
    keyed = with_dense_key(versions, "listing_dim_id", wh.stage_path("listing_dim"))
    return keyed


@table_builder("reviewer_dim")
def build_reviewer_dim(wh: Warehouse) -> DataFrame:
    reviewers = wh.source("guest_reviews").select("reviewer_id", "reviewer_name", "comments").distinct()
    return with_dense_key(reviewers, "reviewer_dim_id", wh.stage_path("reviewer_dim"))


@table_builder("time_dim")
def build_time_dim(wh: Warehouse) -> DataFrame:
    # Overlapping date files repeat whole rows; rows with one date_key are copies.
    return (wh.source("date_rows").dropDuplicates(["date_key"])
            .select(F.col("date_key").alias("time_id"), F.col("full_date").alias("date"),
                    F.col("day_num_in_month").alias("day"), F.col("month_name").alias("month"), "year"))


@table_builder("month_dim")
def build_month_dim(wh: Warehouse) -> DataFrame:
    months = (wh.source("date_rows")
              .select(F.col("month_name").alias("date_month"), F.col("year").alias("date_year"))
              .distinct())
    return with_dense_key(months, "month_id", wh.stage_path("month_dim"))


def profile_pairs(wh: Warehouse) -> DataFrame:
    """Calendar (listing, availability state) pairs with the listing's booking rules."""
    profiles = listing_profiles(listing_rows(wh))
    return (calendar_pairs(wh).join(profiles, F.col("listing_id") == profiles["id"])
            .select("listing_id", *PROFILE_ATTRS).distinct())


@table_builder("property_available")
def build_property_available(wh: Warehouse) -> DataFrame:
    combos = profile_pairs(wh).select(*PROFILE_ATTRS).distinct()
    return with_dense_key(combos, "available_id", wh.stage_path("property_available"))


@table_builder("location_dim")
def build_location_dim(wh: Warehouse) -> DataFrame:
    places = listing_locations(wh).select("country", "city", "neighborhood").distinct()
    keyed = with_dense_key(places, "location_id", wh.stage_path("location_dim"))
    return keyed.withColumn("neighborhood_prev", F.lit(None).cast("string"))


def property_stage(wh: Warehouse) -> DataFrame:
    """Every (listing, availability state, rules) of the calendar with its profile key."""
    return join_null_safe(profile_pairs(wh), wh.table("property_available").select("available_id", *PROFILE_ATTRS),
                          PROFILE_ATTRS)
