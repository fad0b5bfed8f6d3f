"""The booking fact and the monthly revenue fact brought up to date after a newer calendar scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.relational import join_null_safe
from roomledger.operators.scd import next_keys
from roomledger.plans.dims import PROFILE_ATTRS, listing_profiles, listing_rows
from roomledger.plans.facts import (
    REV_FACT_COLUMNS,
    booking_rows,
    by_month,
    in_booking_folders,
    listing_attributes,
    monthly_revenue,
    with_month,
)
from roomledger.plans.maintenance import flags_before_and_after, stored_calendar
from roomledger.plans.warehouse import Warehouse
from roomledger.sources.store import materialise

MONTH = ["year", "month_name"]


def extended_profiles(wh: Warehouse, added: DataFrame) -> DataFrame:
    """The availability profiles, with those that only ``added`` calendar days give."""
    known = wh.table("property_available")
    states = added.select(F.col("listing_id").alias("id"), "available").distinct()
    found = states.join(listing_profiles(listing_rows(wh)), "id").select(*PROFILE_ATTRS).distinct()
    new = found.subtract(known.select(*PROFILE_ATTRS))
    return known.unionByName(next_keys(new, known, "available_id", wh.stage_path("profiles")).select(*known.columns))


def in_months(rows: DataFrame, months: DataFrame, month: str, how: str) -> DataFrame:
    """The rows that lie in ``months`` (``left_semi``) or outside (``left_anti``); days without a month name match too."""
    return rows.join(months, (rows["year"] == months["year"]) & rows[month].eqNullSafe(months["month_name"]), how)


def refresh_revenue(wh: Warehouse, scrape: DataFrame) -> DataFrame:
    """Load ``scrape`` (distinct listing_id, date, available) and return the monthly revenue beside what it was before.

    Only listing-days whose flags changed lose or gain booking facts, and only their months are summed again; all other
    rows stay as stored.  The calendar, both facts and what they build on take their new versions as one change, so
    readers see all old or all new tables.  ``total_before`` is null for a group that had no booked day.
    """
    with wh.staging():
        return _refresh(wh, scrape)


def _refresh(wh: Warehouse, scrape: DataFrame) -> DataFrame:
    stored = wh.table("calendar") if wh.has("calendar") else stored_calendar(wh)
    days = materialise(flags_before_and_after(stored, scrape), wh.stage_path("calendar_days"))
    removed = days.select("listing_id", "date", F.inline(F.array_except("before", "after")))
    added = days.select("listing_id", "date", F.inline(F.array_except("after", "before")))
    # One row per month of the calendar at most.
    months = F.broadcast(materialise(with_month(wh, removed.unionByName(added)).select(*MONTH).distinct(),
                                     wh.stage_path("changed_months")))

    new = {"calendar": wh.write_aside("calendar", days.select("listing_id", "date", F.inline("after"))),
           "property_available": wh.write_aside("property_available", extended_profiles(wh, added))}
    new["listing_attributes"] = wh.write_aside(
        "listing_attributes", listing_attributes(wh, wh.read_aside(new["property_available"])))

    facts = wh.table("booking_fact")
    gone = removed.select(*[F.col(c).alias(f"gone_{c}") for c in removed.columns])
    kept = facts.join(gone, (F.col("listing_id") == F.col("gone_listing_id")) & (F.col("date") == F.col("gone_date"))
                      & F.col("available").eqNullSafe(F.col("gone_available")), "left_anti")
    fresh = next_keys(booking_rows(wh, by_month(added), wh.read_aside(new["listing_attributes"])), facts, "booking_id",
                      wh.stage_path("booked_days"))
    new["booking_fact"] = wh.write_aside("booking_fact", in_booking_folders(kept.unionByName(fresh.select(*facts.columns))))

    before = wh.table("booking_rev_fact")
    booked = wh.read_aside(new["booking_fact"]).where("available = 'f'")
    summed = monthly_revenue(wh, in_months(booked, months, "month_name", "left_semi"))
    untouched = in_months(before, months, "month", "left_anti")
    new["booking_rev_fact"] = wh.write_aside("booking_rev_fact", untouched.unionByName(summed.select(*before.columns)))

    groups = [c for c in REV_FACT_COLUMNS if c != "total_revenue"]
    report = join_null_safe(wh.read_aside(new["booking_rev_fact"]).select(*REV_FACT_COLUMNS),
                            before.select(*groups, F.col("total_revenue").alias("total_before")), groups, "left")
    report = materialise(report, wh.new_path("revenue_report"))
    wh.replace(new)
    return report
