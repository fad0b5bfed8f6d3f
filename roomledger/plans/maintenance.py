"""Maintenance runs: change feeds applied to the dimensions, late facts
loaded against the right listing version, incremental review loads.

Runs that must survive a stop record each batch with its output and skip
the recorded ones when started again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import differs_any, differs_any_null_safe, parse_ymd, price_first_run
from roomledger.operators.keys import with_dense_key
from roomledger.operators.scd import (
    CURRENT,
    corrected_history,
    insert_only,
    overwrite,
    states_by_date,
    versioned_apply,
    versioned_delta_union,
    versions_by_date,
)
from roomledger.plans.dims import HOST_ATTRS, listing_rows
from roomledger.plans.facts import calendar_triples, facts_by_month, is_set, listing_bucket, review_fact_rows
from roomledger.plans.warehouse import Warehouse, build_all
from roomledger.sources.buckets import BucketedTable
from roomledger.sources.loaded_ids import absent_rows, mark_ids
from roomledger.sources.store import append_table, materialise, table_exists

VERSION_TRACKED = ["name", "property_type", "room_type", "price", "accommodates", "amenities", "description"]


# -- hosts (overwrite, no history) -------------------------------------------
def scraped_hosts(wh: Warehouse) -> DataFrame:
    """Distinct (host_id, host attributes) of both listing files."""
    return listing_rows(wh).select("host_id", *HOST_ATTRS).distinct()


def latest_host_updates(updates: DataFrame) -> DataFrame:
    """One row per host: its latest update (exact repeats count once).

    ``max_by`` is an ordinary aggregate, so it combines partially before the
    shuffle and a host with many updates is no hot spot.
    """
    latest = (updates.distinct().groupBy("host_id")
              .agg(F.max_by(F.struct(*HOST_ATTRS, "updated_at"), "updated_at").alias("u")))
    return latest.select("host_id", *[F.col(f"u.{c}").alias(c) for c in HOST_ATTRS],
                         F.col("u.updated_at").alias("updated_at"))


def apply_host_updates(hosts: DataFrame, updates: DataFrame) -> DataFrame:
    """Host table after the feed: per host its latest update overwrites changed rows."""
    delta = latest_host_updates(updates).drop("updated_at")
    return overwrite(hosts, delta, ["host_id"], HOST_ATTRS)


def host_scd1_apply(wh: Warehouse) -> DataFrame:
    result = apply_host_updates(scraped_hosts(wh), wh.source("host_updates"))
    return wh.put("host_current", result)


def change_detect(wh: Warehouse) -> DataFrame:
    """Feed rows paired with the host's scraped rows, flagged by both change rules."""
    feed = wh.source("host_updates").distinct()
    old = scraped_hosts(wh).select("host_id", *[F.col(c).alias(f"old_{c}") for c in HOST_ATTRS])
    pairs = feed.join(old, "host_id")
    new_cols = [F.col(c) for c in HOST_ATTRS]
    old_cols = [F.col(f"old_{c}") for c in HOST_ATTRS]
    return pairs.select("host_id", "updated_at", F.col("old_host_name").alias("old_name"),
                        F.col("host_name").alias("new_name"),
                        differs_any(old_cols, new_cols).alias("changed"),
                        differs_any_null_safe(old_cols, new_cols).alias("changed_null_safe"))


# -- listings (versioned history) --------------------------------------------
def listing_feed(wh: Warehouse) -> DataFrame:
    """The listing change feed with integer price; exact repeats once."""
    feed = wh.source("listing_updates")
    return feed.withColumn("price", price_first_run("price")).distinct()


def conform_listing_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conformed, quarantine) of the raw listing feed.

    A row fits when accommodates is null or all ASCII digits and price is
    null or holds a digit.
    """
    feed = feed.distinct()
    fits = ((F.col("accommodates").isNull() | F.col("accommodates").rlike("^[0-9]+$"))
            & (F.col("price").isNull() | F.col("price").rlike("[0-9]")))
    flagged = feed.withColumn("_fits", F.coalesce(fits, F.lit(False)))
    good = flagged.filter("_fits").drop("_fits").withColumn("price", price_first_run("price"))
    bad = flagged.filter(~F.col("_fits")).drop("_fits")
    return good, bad


def conform_updates(wh: Warehouse) -> DataFrame:
    """The feed rows that fit; the others are written to the table ``listing_updates_quarantine``."""
    good, bad = conform_listing_feed(wh.source("listing_updates"))
    wh.put("listing_updates_quarantine", bad)
    return good.select("listing_id", "name", "price", "accommodates", "effective_date")


def scd2_delta_union(wh: Warehouse) -> DataFrame:
    out = versioned_delta_union(wh.table("listing_dim"), listing_feed(wh), "listing_id", VERSION_TRACKED)
    return out.select("merge_key", "listing_id", *VERSION_TRACKED, "effective_date")


def listing_scd2_apply(wh: Warehouse) -> DataFrame:
    """Listing dimension after the whole feed, in one job (see :func:`versioned_apply`)."""
    result = versioned_apply(wh.table("listing_dim"), listing_feed(wh), "listing_id", VERSION_TRACKED,
                             "listing_dim_id", wh.stage_path("listing_history"))
    return wh.put("listing_history", result)


DATES_AT_ONCE = 366


def apply_listing_history(spark: SparkSession, base_dim: DataFrame, feed: DataFrame, state_dir: str,
                          max_batches: int | None = None) -> DataFrame:
    """Apply the feed in batches of one effective date, resumable.

    Listings that the feed has named so far lie in buckets, of which each date rewrites those its listings are in (see
    :class:`BucketedTable`); all others stay in the table written first.  One job writes the batches of up to
    ``DATES_AT_ONCE`` dates and each version once, however many dates; a stopped run repeats no more than those.  On start the dates on
    record are skipped.  A feed whose rows up to the last recorded date are not the ones applied is an error: versions are
    dated in order, so they cannot be added any more (:func:`correct_listing_history` does that).  ``max_batches`` stops
    early (a planned stop).  Returns the dimension as of the last date on record.
    """
    first, history = BucketedTable(spark, f"{state_dir}/first", ["listing_id"]), BucketedTable(spark, state_dir, ["listing_id"])
    if not first.committed(0):
        first.write(0, base_dim)
    content = F.concat_ws(" ", F.count("*"), F.sum(F.xxhash64(*sorted(feed.columns)).cast("decimal(38,0)")))
    found = feed.groupBy("effective_date").agg(content, F.collect_set(history.bucket())).orderBy("effective_date").collect()
    dates = {day: digest for day, digest, _ in found}
    done = {dt.date.fromordinal(r["number"]): r["digest"] for r in history.records("number > 0")}
    changed = [day for day in sorted(dates.keys() | done.keys()) if done and day <= max(done) and done.get(day) != dates.get(day)]
    if changed:
        raise ValueError(f"the feed has new rows for {changed[0]}, or lacks some, but is applied up to {max(done)}")
    pending = [(day, set(buckets), digest) for day, digest, buckets in found if day not in done][:max_batches]
    for start in range(0, len(pending), DATES_AT_ONCE):
        batches = pending[start:start + DATES_AT_ONCE]
        states = feed.where(F.col("effective_date").between(batches[0][0], batches[-1][0]))
        touched = set().union(*[buckets for _, buckets, _ in batches])
        versions = versions_by_date(_versions_of_named(first, history, states, touched), states, "listing_id", VERSION_TRACKED,
                                    "listing_dim_id", f"{state_dir}/_stage/{batches[0][0].isoformat()}-{uuid.uuid4().hex[:8]}",
                                    _whole_history(first, history))
        bounds = [(F.unix_date(c) + F.lit(dt.date(1970, 1, 1).toordinal())).cast("long").alias(c) for c in ("_since", "_until")]
        history.write_batches(states_by_date(versions).select(*base_dim.columns, *bounds),
                              {day.toordinal(): (buckets, digest) for day, buckets, digest in batches})
    return _whole_history(first, history)


def _versions_of_named(first: BucketedTable, history: BucketedTable, states: DataFrame, touched: set[int]) -> DataFrame:
    """The versions in the ``touched`` buckets of all listings that the feed has named, those of ``states`` included."""
    base = first.current(only=touched).join(states.select("listing_id"), "listing_id", "left_semi")
    known = history.current(only=touched)
    return base if known is None else known.unionByName(base.join(known.select("listing_id"), "listing_id", "left_anti"))


def _whole_history(first: BucketedTable, history: BucketedTable) -> DataFrame:
    known = history.current()
    if known is None:
        return first.current()
    return known.unionByName(first.current().join(known.select("listing_id"), "listing_id", "left_anti"))


def correct_listing_history(wh: Warehouse, corrections: DataFrame) -> DataFrame:
    """The stored listing history after late or corrected states of the feed, which is stored with it.

    Corrections may come one by one, in any order, or all at once, and applying them again changes nothing.
    """
    history = wh.table("listing_history") if wh.has("listing_history") else listing_scd2_apply(wh)
    feed = wh.table("listing_feed") if wh.has("listing_feed") else listing_feed(wh)
    history, feed = corrected_history(history, wh.table("listing_dim"), feed, corrections, "listing_id", VERSION_TRACKED,
                                      "listing_dim_id", wh.stage_path("listing_correction"))
    wh.replace({"listing_history": wh.write_aside("listing_history", history), "listing_feed": wh.write_aside("listing_feed", feed)})
    return wh.table("listing_history")


def listing_history_restart(wh: Warehouse, state_dir: str | None = None,
                            max_batches: int | None = None) -> DataFrame:
    state_dir = state_dir or f"{wh.root}/listing_history_batches/{uuid.uuid4().hex[:8]}"
    return apply_listing_history(wh.spark, wh.table("listing_dim"), listing_feed(wh), state_dir, max_batches)


# -- late facts ---------------------------------------------------------------
def held_back_bookings(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Booking facts (without version columns, distinct) of listings in the feed,
    dated on or after that listing's latest effective date there.

    Only the folders of the feed's years and listing buckets are read.
    """
    latest = feed.groupBy("listing_id").agg(F.max("effective_date").alias("_last"))
    reach = latest.agg(F.year(F.min("_last")).alias("year"), F.collect_set(listing_bucket()).alias("buckets")).first()
    facts = (wh.table("booking_fact").where((F.col("year") >= (reach["year"] or 0)) & F.col("listing_bucket").isin(reach["buckets"]))
             .drop("booking_id", "listing_dim_id", "sale_total"))
    return (facts.join(latest, "listing_id")
            .filter(F.col("date") >= F.col("_last")).drop("_last").distinct())


def late_booking_rows(held: DataFrame, versions: DataFrame, listing_id: int | None = None) -> DataFrame:
    """Held-back rows attached to their listing's current version and price."""
    current = versions.filter(F.col("current_flag") == CURRENT).select(
        "listing_id", "listing_dim_id", F.col("price").alias("sale_total"),
        F.col("effective_date").alias("version_effective_date"))
    rows = held.join(current, "listing_id")
    rows = rows.filter(F.col("country").isNotNull() & F.col("city").isNotNull()
                       & F.col("neighborhood").isNotNull())
    if listing_id is not None:
        rows = rows.filter(F.col("listing_id") == listing_id)
    return rows


def load_late_bookings(wh: Warehouse, versions: DataFrame, listing_id: int | None = None) -> DataFrame:
    """Append late rows to the booking fact with new booking ids above the existing ones."""
    held = held_back_bookings(wh, listing_feed(wh))
    rows = materialise(late_booking_rows(held, versions, listing_id), wh.new_path("late_bookings"))
    top = wh.table("booking_fact").agg(F.max("booking_id")).first()[0] or 0
    keyed = with_dense_key(rows, "_k", wh.stage_path("late_bookings"))
    wh.append("booking_fact", keyed.withColumn("booking_id", F.col("_k") + F.lit(top)))
    return rows.select("listing_id", "date", "available", "country", "city", "neighborhood",
                       "version_effective_date", "sale_total")


def late_booking_load(wh: Warehouse, listing_id: int | None = None) -> DataFrame:
    """Late facts after versioned listing history: a forked warehouse gets the appended rows."""
    maint = wh.fork("late-load")
    versions = listing_scd2_apply(maint)
    return load_late_bookings(maint, versions, listing_id)


SORTED_AT_ONCE = 500_000  # facts in one task, some 100 MB of memory


def facts_with_validity(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Booking facts with the validity range of the listing version each one
    points at, newest day first.

    Versions join a listing's month as one row, so that a history too large to
    broadcast does not shuffle every fact.  Tasks are as many as the facts ask
    for: sorted rows take far more memory than the shuffled bytes, by which
    adaptive execution would size them, and would spill.
    """
    versions = history.select("listing_dim_id", "effective_date", "expire_date", "current_flag")
    tasks = facts.count() // SORTED_AT_ONCE + 1
    months = facts_by_month(facts.select("booking_id", "listing_id", "date", "available", "sale_total", "listing_dim_id"))
    # Dealt out before they become days, as the tasks that send the days hold them too.
    months = months.join(versions, "listing_dim_id", "left").repartition(tasks, "_id_before")
    days = months.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31)))).where(is_set("day - 1"))
    newest_first = [F.col("date").desc(), F.col("booking_id").desc()]
    return (days.select((F.col("_id_before") + F.col("day")).alias("booking_id"), "listing_id",
                        F.date_add("first_day", F.col("day") - 1).alias("date"), "available", "sale_total", "listing_dim_id",
                        "effective_date", "expire_date", "current_flag")
            .repartitionByRange(tasks, *newest_first).orderBy(*newest_first))


def scd2_fact_check(wh: Warehouse, listing_id: int | None = None) -> DataFrame:
    """Every booking fact, or those of one listing, after listing history and the late load, with its version's
    validity range."""
    maint = wh.fork("fact-check")
    history = listing_scd2_apply(maint)
    load_late_bookings(maint, history)
    facts = maint.table("booking_fact")
    return facts_with_validity(facts if listing_id is None else facts.where(F.col("listing_id") == listing_id), history)


# -- calendar ------------------------------------------------------------------
def stored_calendar(wh: Warehouse) -> DataFrame:
    """Distinct (listing_id, date, available) of the calendar's readable dates."""
    return calendar_triples(wh)


def flags_before_and_after(stored: DataFrame, scrape: DataFrame) -> DataFrame:
    """Each listing-day's flags in ``stored``, and those it has once a newer ``scrape`` replaces the days it covers.

    Both hold distinct (listing_id, date, available).  Flags meet in one group per listing and date, which holds a few
    values.
    """
    both = stored.withColumn("newer", F.lit(False)).unionByName(scrape.withColumn("newer", F.lit(True)))
    flag = F.struct("available")  # wrapped, so that a missing flag is collected too
    days = both.groupBy("listing_id", "date").agg(
        F.collect_set(F.when(~F.col("newer"), flag)).alias("before"), F.collect_set(F.when(F.col("newer"), flag)).alias("after"))
    return days.withColumn("after", F.when(F.size("after") > 0, F.col("after")).otherwise(F.col("before")))


def refresh_calendar(stored: DataFrame, scrape: DataFrame) -> DataFrame:
    """``stored`` with the listing-days of a newer ``scrape`` replaced, and whether each became booked or cancelled.

    ``change`` describes the whole day: ``booked``, ``cancelled`` or ``same``.
    """
    def booked(flags: str):
        return F.exists(flags, lambda f: f["available"].eqNullSafe(F.lit("f")))

    change = (F.when(booked("after") & ~booked("before"), "booked").when(booked("before") & ~booked("after"), "cancelled")
              .otherwise("same"))
    return flags_before_and_after(stored, scrape).select("listing_id", "date", F.inline("after"), change.alias("change"))


def booking_fact_history(wh: Warehouse) -> DataFrame:
    """Booked and free days, each with the listing versions valid on that day; days without one are left out."""
    versions = listing_scd2_apply(wh).select("listing_id", "name", F.col("price").alias("sale_total"), "effective_date", "expire_date")
    rows = stored_calendar(wh).join(versions, "listing_id").where("date between effective_date and expire_date")
    return wh.put("booking_fact_history", rows.select(
        "listing_id", "date", "available", "name", F.col("effective_date").alias("version_effective_date"), "sale_total"))


# -- incremental review facts -------------------------------------------------
def append_new_reviews(wh: Warehouse, reviews: DataFrame, fact_path: str) -> int:
    """Append fact rows of reviews whose id is not loaded yet; one atomic write per run.

    Bitmaps beside the fact tell which ids need a look-up there (see ``roomledger.sources.loaded_ids``).

    Returns the number of reviews of the run not yet in the fact.  Reviews
    that yield no fact row (bad date, unknown listing) stay candidates, so a
    listing that arrives later still gets its reviews.
    """
    spark = wh.spark
    # Comments, most of a review's bytes, are not part of the fact.
    new = reviews.select("id", "listing_id", "date", "reviewer_id", "reviewer_name").dropDuplicates(["id"])
    loaded = spark.read.parquet(fact_path).select(F.col("review_id").alias("id")) if table_exists(spark, fact_path) else None
    new = materialise(absent_rows(spark, new, "id", loaded, f"{fact_path}_ids"), wh.stage_path("review_run"))
    count = new.count()
    if count:
        mark_ids(new, "id", f"{fact_path}_ids")
        append_table(review_fact_rows(wh, new), fact_path)
    return count


# -- whole runs ---------------------------------------------------------------
def missing_days(wh: Warehouse) -> DataFrame:
    """Day rows for calendar and review dates that the day dimension lacks."""
    texts = wh.source("calendar_days").select("date").unionByName(wh.source("guest_reviews").select("date")).distinct()
    # Only a canonical text is a date, so distinct texts give distinct dates.
    dates = texts.select(parse_ymd("date").alias("date")).filter(F.col("date").isNotNull())
    return dates.select(F.date_format("date", "yyyyMMdd").cast("int").alias("time_id"), "date",
                        F.dayofmonth("date").alias("day"), F.date_format("date", "MMMM").alias("month"),
                        F.year("date").alias("year"))


def summary(wh: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, rows, path) of written tables; ``path`` lists the table's folders."""
    frames = [wh.table(n).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows", F.lit(",".join(wh.folders(n))).alias("path"))
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


INITIAL_TABLES = ["time_dim", "month_dim", "host_dim", "listing_dim", "reviewer_dim", "location_dim",
                  "property_available", "booking_prep", "booking_fact", "review_fact", "booking_rev_fact"]


def initial_load(wh: Warehouse) -> DataFrame:
    """Build every dimension and fact of the first load and report them."""
    build_all(wh, INITIAL_TABLES)
    return summary(wh, INITIAL_TABLES)


def change_run(wh: Warehouse, root: str | None = None) -> DataFrame:
    """One maintenance run over a fork of ``wh``: hosts, listing history, missing days, then held-back facts.

    Returns a table report.  Each finished step is saved under ``root``; a run started again with the same root goes on
    after the last one and loads nothing twice.
    """
    maint = wh.fork("change-run", root)
    if "hosts" not in maint.steps:
        host_scd1_apply(maint)
        maint.save("hosts")
    if "history" not in maint.steps:
        history = apply_listing_history(maint.spark, maint.table("listing_dim"), listing_feed(maint),
                                        f"{maint.root}/listing_history_batches")
        maint.put("listing_history", history)
        maint.save("history")
    if "days" not in maint.steps:
        days = materialise(missing_days(maint), maint.stage_path("missing_days"))
        maint.put("time_dim", insert_only(maint.table("time_dim"), days, ["time_id"]))
        maint.save("days")
    if "late bookings" not in maint.steps:
        load_late_bookings(maint, maint.table("listing_history"))
        maint.save("late bookings")
    return summary(maint, ["host_current", "listing_history", "time_dim", "booking_fact"])


STORED_TABLES = ["host_dim", "listing_dim", "reviewer_dim", "time_dim", "month_dim", "property_available",
                 "location_dim", "review_fact", "booking_fact", "booking_rev_fact"]


def stored_tables(wh: Warehouse) -> DataFrame:
    """(table_name, rows) of a saved warehouse; a missing table is an error, nothing is built."""
    missing = [name for name in STORED_TABLES if not wh.has(name)]
    if missing:
        raise FileNotFoundError(f"the warehouse under {wh.root} lacks {', '.join(missing)}")
    return summary(wh, STORED_TABLES).select("table_name", "rows")


def history_validity(history: DataFrame) -> DataFrame:
    """Per listing: versions, current versions, first and last effective date, and
    the number of version pairs whose closed validity ranges intersect.

    Pairs are counted by a sweep, not by pairing rows: with valid ranges
    sorted by start, range j meets every earlier range except those that end
    before j starts, so pairs = sum over j of (earlier starts - earlier ends).
    Empty ranges (expiry before effect) meet nothing.  The window is per
    listing and holds two events per version.
    """
    from pyspark.sql import Window

    valid = history.filter(F.col("expire_date") >= F.col("effective_date"))
    events = (valid.select("listing_id", F.col("effective_date").alias("t"), F.lit(0).alias("kind"))
              .unionByName(valid.select("listing_id", F.col("expire_date").alias("t"), F.lit(1).alias("kind"))))
    w = (Window.partitionBy("listing_id").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = events.withColumns({"starts": F.sum(1 - F.col("kind")).over(w), "ends": F.sum("kind").over(w)})
    pairs = (swept.filter(F.col("kind") == 0).groupBy("listing_id")
             .agg(F.sum(F.col("starts") - 1 - F.col("ends")).alias("overlaps")))
    summary_rows = history.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("current_flag") == CURRENT).alias("n_current"),
        F.min("effective_date").alias("first_effective"), F.max("effective_date").alias("last_effective"))
    return (summary_rows.join(pairs, "listing_id", "left")
            .select("listing_id", "n_versions", "n_current", "first_effective", "last_effective",
                    F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps")))


def scd2_validity_check(wh: Warehouse) -> DataFrame:
    return history_validity(listing_scd2_apply(wh.fork("validity")))
