"""Inspection views: one listing's facts joined back to every dimension, and
the re-keying of the review fact onto a rebuilt listing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.keys import with_dense_key
from roomledger.operators.relational import join_null_safe
from roomledger.plans.warehouse import Warehouse

HOT_LISTING = 4242017  # the multi-unit listing, a handy default to inspect


def star_join_check(wh: Warehouse, listing_id: int = HOT_LISTING) -> DataFrame:
    """Booking facts of one listing with their day, version, location, host and profile."""
    facts = wh.table("booking_fact").filter(F.col("listing_id") == listing_id)
    day = wh.table("time_dim").select("time_id", F.col("year").alias("d_year"), "month", F.col("day").alias("d_day"))
    version = wh.table("listing_dim").select("listing_dim_id", "name", "price")
    place = wh.table("location_dim").select("location_id", F.col("country").alias("l_country"),
                                            F.col("city").alias("l_city"), F.col("neighborhood").alias("l_nbh"))
    host = wh.table("host_dim").select("host_key", F.col("host_name").alias("h_name"))
    profile = wh.table("property_available").select("available_id", F.col("maximum_nights").alias("p_max"))
    out = (facts.join(day, "time_id", "left").join(version, "listing_dim_id", "left")
           .join(place, "location_id", "left").join(host, "host_key", "left")
           .join(profile, "available_id", "left"))
    return out.select("listing_id", "date", F.col("d_year").alias("year"), "month", F.col("d_day").alias("day"),
                      "available", "name", "price", F.col("l_country").alias("country"),
                      F.col("l_city").alias("city"), F.col("l_nbh").alias("neighborhood"),
                      F.col("h_name").alias("host_name"), F.col("p_max").alias("maximum_nights"))


def rev_fact_check(wh: Warehouse, listing_id: int = HOT_LISTING) -> DataFrame:
    """Monthly revenue rows of one listing with their month and version name."""
    rev = wh.table("booking_rev_fact").filter(F.col("listing_id") == listing_id)
    months = wh.table("month_dim")
    names = (wh.table("listing_dim").filter(F.col("listing_id") == listing_id)
             .groupBy("listing_id", "price").agg(F.min("name").alias("name")))
    out = rev.join(months, "month_id", "left")
    out = join_null_safe(out, names, ["listing_id", "price"], "left")
    return out.select("listing_id", "date_month", "date_year", "name", "price", "total_revenue")


def review_star_check(wh: Warehouse, listing_id: int = HOT_LISTING) -> DataFrame:
    """Review facts of one listing with reviewer row, day and version name."""
    facts = wh.table("review_fact").filter(F.col("listing_id") == listing_id)
    texts = (wh.source("guest_reviews").filter(F.col("listing_id") == listing_id)
             .dropDuplicates(["id"]).select(F.col("id").alias("review_id"), "comments"))
    with_text = facts.join(texts, "review_id", "left")
    # The dimension holds every review's text; only this listing's reviewers take part in the join.
    reviewers = wh.table("reviewer_dim").join(with_text.select("reviewer_id").distinct(), "reviewer_id", "left_semi")
    matched = join_null_safe(with_text, reviewers, ["reviewer_id", "reviewer_name", "comments"], "left")
    day = wh.table("time_dim").select("time_id", "year", "month")
    out = matched.join(day, "time_id", "left")
    return out.select("review_id", "listing_id", "reviewer_name", "comments", "year", "month", "name",
                      "review_scores_rating")


def rekey_review_fact(wh: Warehouse) -> DataFrame:
    """Re-key the review fact onto a rebuilt listing dimension via the natural listing id.

    The rebuilt dimension gets fresh keys in a fixed order and is written first, then the re-keyed fact; only then does
    the new dimension take the old one's place, whose files are removed.  A listing with two versions has two rows per
    fact row here; ``swap_listing_keys`` keeps each fact row's version instead and moves both facts.
    """
    old, fact = wh.table("listing_dim"), wh.table("review_fact").select("review_id", "listing_id", "review_scores_rating")
    order = [F.col(c).asc_nulls_first() for c in
             ["listing_id", "name", "property_type", "room_type", "price", "accommodates", "amenities",
              "description"]]
    fresh = with_dense_key(old.drop("listing_dim_id"), "listing_dim_id", wh.stage_path("listing_dim_rebuilt"), order)
    rebuilt = wh.write_aside("listing_dim", fresh.select(*old.columns))
    versions = wh.read_aside(rebuilt).select("listing_id", F.col("listing_dim_id").alias("new_listing_dim_id"), "name", "price")
    rekeyed = wh.put("review_fact_rekeyed", fact.join(versions, "listing_id"))
    wh.replace({"listing_dim": rebuilt})
    return rekeyed.select("review_id", "listing_id", "new_listing_dim_id", "name", "price", "review_scores_rating")
