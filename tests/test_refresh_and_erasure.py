"""A newer calendar brings both facts up to date; guests can be forgotten."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.plans.erasure import erase_guests, reviews_with_guests
from roomledger.plans.facts import BOOKING_FACT_COLUMNS, REV_FACT_COLUMNS
from roomledger.plans.maintenance import refresh_calendar, stored_calendar
from roomledger.plans.revenue_refresh import refresh_revenue
from roomledger.plans.warehouse import Warehouse
from roomledger.sources.tables import SOURCE_NAMES
from tests.conftest import sample

BOOKED = [c for c in BOOKING_FACT_COLUMNS if c != "booking_id"]


def _rows(df):
    return sorted(map(str, df.collect()))


def _source_with(src, calendar):
    """The source folder with another calendar."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_NAMES:
        if name != "calendar_days":
            os.symlink(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    old = calendar.sparkSession.read.parquet(f"{src}/calendar_days.parquet")
    days = calendar.withColumn("date", F.col("date").cast("string"))
    days.select(*[F.col(f.name) if f.name in days.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in old.schema]).write.parquet(
        f"{folder}/calendar_days.parquet")
    return folder


def test_refreshed_facts_equal_those_built_from_the_newer_calendar(spark):
    src = sample("sf0.001")
    stored = stored_calendar(Warehouse.shared(spark, src))
    # Some days swap their flag, some get one that no day had, and July stays as it was.
    swapped = F.when(F.dayofmonth("date") == 3, "x").when(F.col("available") == "f", "t").otherwise("f")
    scrape = stored.where("date >= '2025-06-10' and month(date) != 7 and (listing_id + day(date)) % 3 = 0").withColumn("available", swapped).distinct()
    Warehouse.shared(spark, src).table("booking_rev_fact")
    wh = Warehouse.shared(spark, src).fork("refresh-test")
    before = {tuple(r)[:-1]: r.total_revenue for r in wh.table("booking_rev_fact").select(*REV_FACT_COLUMNS).collect()}

    report = refresh_revenue(wh, scrape)
    rebuilt = Warehouse(spark, _source_with(src, refresh_calendar(stored, scrape).drop("change")))
    assert _rows(report.select(*REV_FACT_COLUMNS)) == _rows(rebuilt.table("booking_rev_fact").select(*REV_FACT_COLUMNS))
    assert _rows(wh.table("booking_fact").select(*BOOKED)) == _rows(rebuilt.table("booking_fact").select(*BOOKED))
    assert wh.table("booking_fact").select("booking_id").distinct().count() == wh.table("booking_fact").count()
    assert wh.table("booking_fact").join(wh.table("property_available"), "available_id", "left_anti").isEmpty()
    rows = report.collect()
    assert all(r.total_before == before.get(tuple(r)[:-2]) for r in rows)
    assert {r.month for r in rows if r.total_before != r.total_revenue} and all(r.total_before == r.total_revenue for r in rows if r.month == "July")

    again = refresh_revenue(wh, scrape)
    assert _rows(again.select(*REV_FACT_COLUMNS)) == _rows(report.select(*REV_FACT_COLUMNS))
    assert again.where("total_before is distinct from total_revenue").isEmpty()


def test_forgotten_guests_leave_every_file(spark):
    wh = Warehouse(spark, sample("sf0.001"))
    whole = {(r.review_id, r.listing_id, r.date, r.review_scores_rating): r for r in reviews_with_guests(wh).collect()}
    dim = wh.table("reviewer_dim").toPandas().set_index("reviewer_dim_id")
    guests = wh.source("guest_reviews").select("reviewer_id").where("reviewer_id % 10 = 0")

    assert erase_guests(wh, guests) == []
    left = reviews_with_guests(wh).collect()
    assert len(left) == wh.table("review_fact").count() == reports.review_fact_build(spark, sample("sf0.001")).count()
    for r in left:
        was = whole[(r.review_id, r.listing_id, r.date, r.review_scores_rating)]
        assert tuple(r) == tuple(was) if was.reviewer_id % 10 else (r.reviewer_id, r.reviewer_name, r.comments) == (None, None, None)
    assert any(r.reviewer_id is None for r in left) and len(wh.table("reviewer_dim").toPandas()) == len(dim)

    files = [os.path.join(d, f) for d, _, names in os.walk(wh.root.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    kept = [set(pd.read_parquet(f).get("reviewer_id", pd.Series(dtype=float)).dropna()) for f in files]
    assert any(kept) and not any(i % 10 == 0 for ids in kept for i in ids)

    assert erase_guests(wh, guests) == [] and _rows(reviews_with_guests(wh)) == sorted(map(str, left))
