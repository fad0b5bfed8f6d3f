"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from roomledger import reports
from roomledger.oracle import oracle_queries
from tests.conftest import sample
from tests.oracle import assert_same_rows, duck

# query name -> function of (spark, source folder)
CHECKED = {
    "q6_long_stay_share": reports.long_stay_share,
    "long_stay_share_booked": reports.long_stay_share_booked,
    "q1_rank_by_sale": reports.rank_listings_by_sale,
    "q1_rank_by_rev_fact": reports.rank_listings_by_monthly_fact,
    "q4_excellent_reviews": reports.excellent_listings,
    "excellent_reviews_nulls_kept": reports.excellent_listings_nulls_kept,
    "booking_rev_fact_build": reports.booking_rev_fact_build,
    "monthly_revenue_by_sale_total": reports.monthly_revenue_by_sale_total,
    "review_fact_build": reports.review_fact_build,
    "ws_daily_bookings_a": reports.daily_bookings_a,
    "ws_daily_bookings_b": reports.daily_bookings_b,
    "ws_neighborhood_bookings_reviews": reports.neighborhood_bookings_reviews,
    "ws_property_type_factor": reports.property_type_factor,
    "ws_superhost_factor": reports.superhost_factor,
    "ws_instant_bookable_factor": reports.instant_bookable_factor,
    "drill_time": reports.drill_time,
    "drill_location": reports.drill_location,
    "role_playing_time": reports.role_playing_time,
    "avg_price_overall": reports.avg_price_overall,
    "time_dim_build": reports.time_dim_build,
    "location_a_build": reports.location_a_build,
    "location_b_build": reports.location_b_build,
    "listing_staging": reports.listing_staging,
    "review_staging": reports.review_staging,
    "price_parse": reports.price_parse,
    "project_existing": reports.project_existing,
    "rename_columns": reports.rename_columns,
    "star_projection": reports.star_projection,
    "recode_flags": reports.recode_flags,
    "filter_eq": reports.filter_eq,
    "distinct_rows": reports.distinct_rows,
    "union_by_name": reports.union_by_name,
    "join_inner": reports.join_inner,
    "head_n": reports.head_n,
    "surrogate_key": reports.surrogate_key,
    "null_profile": reports.null_profile,
    "profile_shape": reports.profile_shape,
    "pk_violations": reports.pk_violations,
    "fk_violations": reports.fk_violations,
    "orphan_reviews": reports.orphan_reviews,
    "delta_dup_keys": reports.delta_dup_keys,
    "reviewer_name_conflicts": reports.reviewer_name_conflicts,
    "listing_month_occupancy": reports.listing_month_occupancy,
    "neighbourhood_occupancy": reports.neighbourhood_occupancy,
    "host_portfolio_revenue": reports.host_portfolio_revenue,
    "superhost_occupancy": reports.superhost_occupancy,
    "weekday_occupancy": reports.weekday_occupancy,
    "response_time_factor": reports.response_time_factor,
    "room_type_revenue": reports.room_type_revenue,
    "price_change_effect": reports.price_change_effect,
    "seasonal_price_curve": reports.seasonal_price_curve,
    "booked_stretches": reports.booked_stretches,
    "amenity_price_factor": reports.amenity_price_factor,
    "listing_price_benchmark": reports.listing_price_benchmark,
    "unbookable_gaps": reports.unbookable_gaps,
    "listings_also_visited": reports.listings_also_visited,
    "load_reconciliation": reports.load_reconciliation,
    "neighbourhood_review_words": reports.neighbourhood_review_words,
    "ws_superhost_attr": reports.shared_superhost_price,
    "reviews_by_month": reports.reviews_by_month,
    "change_detect": reports.change_detect,
    "scd2_delta_union": reports.scd2_delta_union,
    "host_scd1_apply": reports.host_scd1_apply,
    "host_updates_stream": reports.host_updates_stream,
    "conform_updates": reports.conform_updates,
    "ingest_reviews": reports.ingest_reviews,
    "review_stream_ingest": reports.review_stream_ingest,
    "ingest_calendar": reports.ingest_calendar,
    "ingest_listings": reports.ingest_listings,
    "csv_roundtrip": reports.csv_roundtrip,
    "calendar_stream_bookings": reports.calendar_stream_bookings,
    "star_join_check": reports.star_join_check,
    "rev_fact_check": reports.rev_fact_check,
    "review_star_check": reports.review_star_check,
}

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in CHECKED if n in SQL))
def test_query_matches_sql(spark, name, folder):
    src = sample(folder)
    expected = duck(src).execute(SQL[name]).df()
    assert_same_rows(CHECKED[name](spark, src), expected)


def test_every_sql_file_is_checked():
    assert set(SQL) <= set(CHECKED)
