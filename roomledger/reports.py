"""Every warehouse job and question as a function of (spark, source_dir).

``source_dir`` is the folder holding the marketplace's source tables.  Jobs
that only read share one initial-load warehouse per session and folder (its
tables are written once under ``spark.checkpoint.dir``); jobs that change
tables work on a fork or in a fresh output folder, so readers never see a
table change.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

import roomledger.plans.dims as dims
import roomledger.plans.facts as facts
from roomledger.operators import quality
from roomledger.plans import analytics, basics, inspection, maintenance, markets, models, questions, rekeying, worksheets
from roomledger.plans.alternatives import listings_also_visited
from roomledger.plans.gaps import unbookable_gaps
from roomledger.plans.reconciliation import load_reconciliation
from roomledger.plans.review_words import neighbourhood_review_words
from roomledger.plans.warehouse import Warehouse
from roomledger.session import warehouse_root
from roomledger.sources import ingest
from roomledger.sources.tables import SOURCE_NAMES
from roomledger.streaming import jobs as streams


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.shared(spark, source_dir)


def _out(spark: SparkSession, label: str) -> str:
    return warehouse_root(spark, label)


# -- dimension and fact builds ------------------------------------------------
def host_dim_build(spark, source_dir):
    return warehouse(spark, source_dir).table("host_dim").select(
        "host_key", "host_name", "host_is_superhost", "host_response_time")


def listing_dim_build(spark, source_dir):
    return warehouse(spark, source_dir).table("listing_dim").select(
        "listing_dim_id", "listing_id", "name", "property_type", "room_type", "price", "accommodates",
        "amenities", "description", "effective_date", "expire_date", "current_flag")


def reviewer_dim_build(spark, source_dir):
    return warehouse(spark, source_dir).table("reviewer_dim").select(
        "reviewer_dim_id", "reviewer_id", "reviewer_name", "comments")


def time_dim_build(spark, source_dir):
    return warehouse(spark, source_dir).table("time_dim").select("time_id", "date", "day", "month", "year")


def month_dim_build(spark, source_dir):
    return warehouse(spark, source_dir).table("month_dim").select("month_id", "date_month", "date_year")


def property_available_build(spark, source_dir):
    return warehouse(spark, source_dir).table("property_available").select(
        "available_id", "available", "minimum_nights", "maximum_nights", "instant_bookable")


def location_a_build(spark, source_dir):
    return dims.location_a(warehouse(spark, source_dir).source("listings_a"))


def location_b_build(spark, source_dir):
    return dims.location_b(warehouse(spark, source_dir).source("listings_b"))


def location_dim_build(spark, source_dir):
    return warehouse(spark, source_dir).table("location_dim").select(
        "location_id", "country", "city", "neighborhood", "neighborhood_prev")


def listing_staging(spark, source_dir):
    return basics.listing_staging(warehouse(spark, source_dir))


def review_staging(spark, source_dir):
    return basics.review_staging(warehouse(spark, source_dir))


def property_stage(spark, source_dir):
    return dims.property_stage(warehouse(spark, source_dir)).select(
        "listing_id", "available", "minimum_nights", "maximum_nights", "instant_bookable", "available_id")


def booking_prep_build(spark, source_dir):
    return warehouse(spark, source_dir).table("booking_prep")


def booking_fact_build(spark, source_dir):
    return warehouse(spark, source_dir).table("booking_fact").select(*facts.BOOKING_FACT_COLUMNS)


def review_fact_build(spark, source_dir):
    return warehouse(spark, source_dir).table("review_fact").select(*facts.REVIEW_FACT_COLUMNS)


def booking_rev_fact_build(spark, source_dir):
    return warehouse(spark, source_dir).table("booking_rev_fact").select(*facts.REV_FACT_COLUMNS)


def monthly_revenue_by_sale_total(spark, source_dir):
    return questions.monthly_revenue_by_sale_total(warehouse(spark, source_dir))


# -- questions ------------------------------------------------------------------
def rank_listings_by_sale(spark, source_dir, year: int = questions.DEFAULT_YEAR):
    return questions.rank_by_sale(warehouse(spark, source_dir), year)


def rank_listings_by_monthly_fact(spark, source_dir, year: int = questions.DEFAULT_YEAR):
    return questions.rank_by_rev_fact(warehouse(spark, source_dir), year)


def excellent_listings(spark, source_dir):
    return questions.excellent_reviews(warehouse(spark, source_dir))


def excellent_listings_nulls_kept(spark, source_dir):
    return questions.excellent_reviews_nulls_kept(warehouse(spark, source_dir))


def long_stay_share(spark, source_dir, year: int = questions.DEFAULT_YEAR):
    return questions.long_stay_share(warehouse(spark, source_dir), year)


def long_stay_share_booked(spark, source_dir, year: int = questions.DEFAULT_YEAR):
    return questions.long_stay_share_booked(warehouse(spark, source_dir), year)


def avg_price_overall(spark, source_dir):
    return questions.avg_price_overall(warehouse(spark, source_dir))


# -- worksheets -------------------------------------------------------------------
def property_type_factor(spark, source_dir, city: str = worksheets.CITY_A):
    return worksheets.property_type_factor(warehouse(spark, source_dir), city)


def superhost_factor(spark, source_dir):
    return worksheets.superhost_factor(warehouse(spark, source_dir))


def instant_bookable_factor(spark, source_dir):
    return worksheets.instant_bookable_factor(warehouse(spark, source_dir))


def daily_bookings_a(spark, source_dir):
    return worksheets.daily_bookings(warehouse(spark, source_dir), worksheets.COUNTRY_A, *worksheets.WINDOW_A)


def daily_bookings_b(spark, source_dir):
    return worksheets.daily_bookings(warehouse(spark, source_dir), worksheets.COUNTRY_B, *worksheets.WINDOW_B)


def neighborhood_bookings_reviews(spark, source_dir, country: str = worksheets.COUNTRY_B):
    return worksheets.neighborhood_bookings_reviews(warehouse(spark, source_dir), country)


def neighborhoods_in_range(spark, source_dir, country: str = worksheets.COUNTRY_B, low: int | None = 97, high: int | None = 376):
    return worksheets.neighborhood_bookings_reviews(warehouse(spark, source_dir), country, low, high)


def shared_superhost_price(spark, source_dir, city: str = worksheets.CITY_A):
    return markets.shared_superhost_price(warehouse(spark, source_dir), city)


def market_worksheet(spark, source_dir):
    return worksheets.market_overview(warehouse(spark, source_dir))


def drill_time(spark, source_dir):
    return worksheets.drill_time(warehouse(spark, source_dir))


def drill_location(spark, source_dir):
    return worksheets.drill_location(warehouse(spark, source_dir))


def role_playing_time(spark, source_dir):
    return worksheets.role_playing_time(warehouse(spark, source_dir))


# -- inspection -------------------------------------------------------------------
def star_join_check(spark, source_dir, listing_id: int = inspection.HOT_LISTING):
    return inspection.star_join_check(warehouse(spark, source_dir), listing_id)


def rev_fact_check(spark, source_dir, listing_id: int = inspection.HOT_LISTING):
    return inspection.rev_fact_check(warehouse(spark, source_dir), listing_id)


def review_star_check(spark, source_dir, listing_id: int = inspection.HOT_LISTING):
    return inspection.review_star_check(warehouse(spark, source_dir), listing_id)


def rekey_review_fact(spark, source_dir):
    """In a warehouse of its own, whose old dimension goes."""
    return inspection.rekey_review_fact(Warehouse(spark, source_dir))


# -- data quality -------------------------------------------------------------------
PROFILED = ["listings_a", "listings_b", "calendar_days", "guest_reviews", "host_updates", "listing_updates"]


def null_profile(spark, source_dir):
    wh = warehouse(spark, source_dir)
    return quality.null_profile({n: wh.source(n) for n in PROFILED})


def profile_shape(spark, source_dir):
    wh = warehouse(spark, source_dir)
    return quality.profile_shape({n: wh.source(n) for n in SOURCE_NAMES})


def pk_violations(spark, source_dir):
    wh = warehouse(spark, source_dir)
    return quality.pk_violations({"listings_a": (wh.source("listings_a"), "id"),
                                  "listings_b": (wh.source("listings_b"), "id"),
                                  "guest_reviews": (wh.source("guest_reviews"), "id"),
                                  "date_rows": (wh.source("date_rows"), "date_key")})


def fk_violations(spark, source_dir):
    from roomledger.functions import parse_ymd
    wh = warehouse(spark, source_dir)
    ids = wh.source("listings_a").select("id").unionByName(wh.source("listings_b").select("id"))
    days = wh.table("time_dim").select("date")
    cal, rev = wh.source("calendar_days"), wh.source("guest_reviews")
    parts = [quality.reference_orphans("calendar.listing", cal, "listing_id", ids, "id"),
             quality.reference_orphans("review.listing", rev, "listing_id", ids, "id"),
             quality.reference_orphans("review.date", rev, parse_ymd("date"), days, "date"),
             quality.reference_orphans("calendar.date", cal, parse_ymd("date"), days, "date")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reviews(spark, source_dir):
    wh = warehouse(spark, source_dir)
    ids = wh.source("listings_a").select("id").unionByName(wh.source("listings_b").select("id")).distinct()
    reviews = wh.source("guest_reviews").select("id", "listing_id", "date", "reviewer_id").distinct()
    return reviews.join(ids, reviews["listing_id"] == ids["id"], "left_anti")


def delta_dup_keys(spark, source_dir):
    wh = warehouse(spark, source_dir)
    return (quality.duplicate_keys("host_updates", wh.source("host_updates"), "host_id")
            .unionByName(quality.duplicate_keys("listing_updates", wh.source("listing_updates"), "listing_id")))


def reviewer_name_conflicts(spark, source_dir):
    return analytics.reviewer_name_conflicts(warehouse(spark, source_dir))


# -- maintenance -------------------------------------------------------------------
def scd2_delta_union(spark, source_dir):
    return maintenance.scd2_delta_union(warehouse(spark, source_dir))


def host_scd1_apply(spark, source_dir):
    return maintenance.host_scd1_apply(warehouse(spark, source_dir).fork("hosts"))


def listing_scd2_apply(spark, source_dir):
    return maintenance.listing_scd2_apply(warehouse(spark, source_dir).fork("listing-history"))


def scd2_fact_check(spark, source_dir, listing_id: int | None = None):
    return maintenance.scd2_fact_check(warehouse(spark, source_dir), listing_id)


def booking_fact_history(spark, source_dir):
    return maintenance.booking_fact_history(warehouse(spark, source_dir).fork("fact-history"))


def scd2_validity_check(spark, source_dir):
    return maintenance.scd2_validity_check(warehouse(spark, source_dir))


def listing_history_restart(spark, source_dir, state_dir: str | None = None, max_batches: int | None = None):
    wh = warehouse(spark, source_dir).fork("listing-batches")
    return maintenance.listing_history_restart(wh, state_dir, max_batches)


def change_detect(spark, source_dir):
    return maintenance.change_detect(warehouse(spark, source_dir))


def late_booking_load(spark, source_dir, listing_id: int | None = None):
    return maintenance.late_booking_load(warehouse(spark, source_dir), listing_id)


def conform_updates(spark, source_dir):
    return maintenance.conform_updates(warehouse(spark, source_dir).fork("conform"))


def warehouse_initial_load(spark, source_dir):
    return maintenance.initial_load(Warehouse(spark, source_dir))


def warehouse_change_run(spark, source_dir, root: str | None = None):
    return maintenance.change_run(warehouse(spark, source_dir), root)


def warehouse_reopen(spark, source_dir):
    """Write and save a warehouse, then take stock of it from a session that knows only its root."""
    first = Warehouse(spark, source_dir)
    for name in maintenance.STORED_TABLES:
        first.table(name)
    first.save()
    return maintenance.stored_tables(Warehouse.open(spark.newSession(), first.root))


def listing_key_swap(spark, source_dir):
    """Re-key the listing dimension and both facts of a warehouse of its own."""
    wh = Warehouse(spark, source_dir)
    rekeying.swap_listing_keys(wh)
    return rekeying.facts_per_version(wh)


# -- ingestion -------------------------------------------------------------------
def ingest_listings(spark, source_dir):
    return ingest.ingest_listings(spark, source_dir, _out(spark, "ingest-listings"))


def ingest_calendar(spark, source_dir):
    return ingest.ingest_calendar(spark, source_dir, _out(spark, "ingest-calendar"))


def ingest_reviews(spark, source_dir):
    return ingest.ingest_reviews(spark, source_dir, _out(spark, "ingest-reviews"))


def csv_roundtrip(spark, source_dir):
    return ingest.csv_roundtrip(spark, source_dir, _out(spark, "csv"))


# -- streams -------------------------------------------------------------------------
def host_updates_stream(spark, source_dir):
    return streams.host_updates_stream(spark, source_dir, _out(spark, "host-stream"))


def calendar_stream_bookings(spark, source_dir):
    return streams.calendar_stream_bookings(spark, source_dir, _out(spark, "calendar-stream"))


def review_stream_ingest(spark, source_dir):
    return streams.review_stream_ingest(spark, source_dir, _out(spark, "review-stream"))


# -- analytics ---------------------------------------------------------------------
def listing_month_occupancy(spark, source_dir):
    return analytics.listing_month_occupancy(warehouse(spark, source_dir))


def neighbourhood_occupancy(spark, source_dir):
    return analytics.neighbourhood_occupancy(warehouse(spark, source_dir))


def response_time_factor(spark, source_dir):
    return analytics.response_time_factor(warehouse(spark, source_dir))


def weekday_occupancy(spark, source_dir):
    return analytics.weekday_occupancy(warehouse(spark, source_dir))


def superhost_occupancy(spark, source_dir):
    return analytics.superhost_occupancy(warehouse(spark, source_dir))


def room_type_revenue(spark, source_dir):
    return analytics.room_type_revenue(warehouse(spark, source_dir))


def seasonal_price_curve(spark, source_dir):
    return markets.seasonal_price_curve(warehouse(spark, source_dir))


def booked_stretches(spark, source_dir):
    return markets.booked_stretches(warehouse(spark, source_dir))


def amenity_price_factor(spark, source_dir):
    return markets.amenity_price_factor(warehouse(spark, source_dir))


def listing_price_benchmark(spark, source_dir):
    return markets.listing_price_benchmark(warehouse(spark, source_dir))


def price_change_effect(spark, source_dir, days: int = 30):
    return analytics.price_change_effect(warehouse(spark, source_dir), days)


def host_portfolio_revenue(spark, source_dir):
    return analytics.host_portfolio_revenue(warehouse(spark, source_dir))


def reviews_by_month(spark, source_dir):
    return analytics.reviews_by_month(warehouse(spark, source_dir))


def review_text_clean(spark, source_dir):
    return analytics.review_text_clean(warehouse(spark, source_dir))


def approx_distinct_reviewers(spark, source_dir):
    return analytics.approx_distinct_reviewers(warehouse(spark, source_dir))


def approx_price_quantiles(spark, source_dir):
    return analytics.price_quantiles(warehouse(spark, source_dir))


def approx_top_reviewed(spark, source_dir):
    return analytics.top_reviewed(warehouse(spark, source_dir))


def price_factor_model(spark, source_dir):
    return models.price_factor_model(warehouse(spark, source_dir))


def review_score_model(spark, source_dir):
    return models.review_score_model(warehouse(spark, source_dir))


# -- single operators -----------------------------------------------------------------
def price_parse(spark, source_dir):
    return basics.price_parse(warehouse(spark, source_dir))


def project_existing(spark, source_dir):
    return basics.location_columns_of_b(warehouse(spark, source_dir))


def rename_columns(spark, source_dir):
    return basics.renamed_date_rows(warehouse(spark, source_dir))


def star_projection(spark, source_dir):
    return basics.calendar_with_listing(warehouse(spark, source_dir))


def recode_flags(spark, source_dir):
    return basics.recode_flags(warehouse(spark, source_dir))


def filter_eq(spark, source_dir, listing_id: int = inspection.HOT_LISTING):
    return basics.calendar_of_listing(warehouse(spark, source_dir), listing_id)


def distinct_rows(spark, source_dir):
    return basics.distinct_review_rows(warehouse(spark, source_dir))


def union_by_name(spark, source_dir):
    return basics.stacked_listings(warehouse(spark, source_dir))


def join_null_safe(spark, source_dir):
    return basics.listing_host_keys(warehouse(spark, source_dir))


def join_left_null_safe(spark, source_dir):
    return basics.listing_version_match(warehouse(spark, source_dir))


def join_inner(spark, source_dir):
    return basics.reviews_with_day(warehouse(spark, source_dir))


def head_n(spark, source_dir, n: int = 5):
    return basics.first_listings(warehouse(spark, source_dir), n)


def surrogate_key(spark, source_dir):
    return basics.review_keys(warehouse(spark, source_dir))


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__] + [
               f.__name__ for f in (unbookable_gaps, load_reconciliation, neighbourhood_review_words)]
