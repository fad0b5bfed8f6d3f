"""Market analytics: occupancy, host portfolios, review volume, review text,
data-quality views on reviewers, and sketch-based summaries.

Aggregations that cross the big tables reduce first (per listing and day, per
listing and month, per listing and price) and only then join listing
attributes, so the join sees one row per listing-period rather than one per
calendar row, and the hot multi-unit listing is already collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions import clean_comment, parse_ymd, price_full_amount
from roomledger.plans.dims import listing_locations, listing_rows
from roomledger.plans.facts import booked_facts, distinct_reviews
from roomledger.plans.warehouse import Warehouse


def listing_days(wh: Warehouse) -> DataFrame:
    """One row per (listing_id, date) with a parsable date; booked when any row that day is 'f'."""
    cal = wh.source("calendar_days").select("listing_id", parse_ymd("date").alias("date"), "available")
    return (cal.filter(F.col("date").isNotNull()).groupBy("listing_id", "date")
            .agg(F.max((F.col("available") == "f").cast("int")).alias("booked")))


def listing_month_occupancy(wh: Warehouse) -> DataFrame:
    days = listing_days(wh)
    return (days.groupBy("listing_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("booked").cast("long").alias("booked_days"))
            .withColumn("occupancy", F.col("booked_days").cast("double") / F.col("days")))


def neighbourhood_occupancy(wh: Warehouse) -> DataFrame:
    per_listing = listing_month_occupancy(wh).drop("occupancy")
    places = listing_locations(wh).select(F.col("id").alias("listing_id"), "country", "city",
                                          "neighborhood").distinct()
    return (per_listing.join(places, "listing_id")
            .groupBy("country", "city", "neighborhood", "year", "month")
            .agg(F.sum("days").alias("listing_days"), F.sum("booked_days").alias("booked_days"))
            .withColumn("occupancy", F.col("booked_days").cast("double") / F.col("listing_days")))


def weekday_occupancy(wh: Warehouse) -> DataFrame:
    """Booked share of listing-days per country, city and ISO day of week (1 = Monday).

    Listing-days are reduced to one row per listing and weekday before the
    listing-sized location rows join; a listing whose rows name several
    places counts under each.
    """
    per_listing = (listing_days(wh).groupBy("listing_id", (F.weekday("date") + 1).alias("iso_weekday"))
                   .agg(F.count(F.lit(1)).alias("_days"), F.sum("booked").alias("_booked")))
    places = listing_locations(wh).select(F.col("id").alias("listing_id"), "country", "city").distinct()
    return (per_listing.join(places, "listing_id")
            .groupBy("country", "city", "iso_weekday")
            .agg(F.sum("_days").alias("listing_days"), F.sum("_booked").cast("long").alias("booked_days"))
            .withColumn("occupancy", F.col("booked_days").cast("double") / F.col("listing_days")))


def superhost_occupancy(wh: Warehouse) -> DataFrame:
    """Booked share of listing-days per host superhost flag and month.

    Listing-days come reduced per listing and month; a listing whose rows
    carry both flags (a re-scrape) counts under each, a missing flag is its
    own group.
    """
    per_listing = listing_month_occupancy(wh).drop("occupancy")
    flags = listing_rows(wh).select(F.col("id").alias("listing_id"), "host_is_superhost").distinct()
    return (per_listing.join(flags, "listing_id")
            .groupBy("host_is_superhost", "year", "month")
            .agg(F.sum("days").alias("listing_days"), F.sum("booked_days").alias("booked_days"))
            .withColumn("occupancy", F.col("booked_days").cast("double") / F.col("listing_days")))


def response_time_factor(wh: Warehouse) -> DataFrame:
    """Price, rating and occupancy per host response time.

    Listing descriptions (id, response time, whole nightly price, rating)
    count once each for the averages; a listing re-scraped under another
    response time counts under each, and a missing value is its own group.
    Occupancy is the booked share of the calendar's listing-days, reduced to
    one row per listing before the listing-sized attributes join.
    """
    described = (listing_rows(wh)
                 .select(F.col("id").alias("listing_id"), "host_response_time",
                         price_full_amount("price").alias("price"), "review_scores_rating")
                 .distinct())
    factor = described.groupBy("host_response_time").agg(
        F.count_distinct("listing_id").alias("listings"), F.avg("price").alias("avg_price"),
        F.avg("review_scores_rating").alias("avg_rating"))
    per_listing = (listing_days(wh).groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("_days"), F.sum("booked").alias("_booked")))
    times = described.select("listing_id", "host_response_time").distinct()
    occupancy = (per_listing.join(times, "listing_id").groupBy("host_response_time")
                 .agg(F.sum("_days").alias("listing_days"), F.sum("_booked").cast("long").alias("booked_days")))
    out = factor.join(occupancy, factor["host_response_time"].eqNullSafe(occupancy["host_response_time"]), "left")
    return out.select(factor["host_response_time"], "listings", "avg_price", "avg_rating",
                      F.coalesce("listing_days", F.lit(0)).cast("long").alias("listing_days"),
                      F.coalesce("booked_days", F.lit(0)).cast("long").alias("booked_days"),
                      F.try_divide(F.col("booked_days").cast("double"), F.col("listing_days")).alias("occupancy"))


def room_type_revenue(wh: Warehouse) -> DataFrame:
    """Booked nights, revenue and average nightly price per city, room type and month.

    Revenue is the calendar's own nightly price (whole amount) of each booked
    calendar row, exact repeats counted once; the average is over nights
    with a price.  Nights are summed per listing and month before the
    listing-sized attributes join; a listing with several cities or room
    types across its rows counts under each combination.
    """
    booked = (wh.source("calendar_days").filter(F.col("available") == "f").dropDuplicates()
              .select("listing_id", parse_ymd("date").alias("date"), price_full_amount("price").alias("nightly"))
              .filter(F.col("date").isNotNull()))
    per_listing = (booked.groupBy("listing_id", F.year("date").alias("year"), F.month("date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("_nights"), F.sum("nightly").alias("_revenue"),
                        F.count("nightly").alias("_priced")))
    places = listing_locations(wh).select("id", "city")
    kinds = listing_rows(wh).select("id", "room_type")
    attrs = places.join(kinds, "id").distinct().withColumnRenamed("id", "listing_id")
    return (per_listing.join(attrs, "listing_id")
            .groupBy("city", "room_type", "year", "month")
            .agg(F.sum("_nights").alias("booked_nights"), F.sum("_revenue").alias("revenue"),
                 F.sum("_priced").alias("_priced"))
            .select("city", "room_type", "year", "month", "booked_nights", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("_priced")).alias("avg_nightly_price")))


def feed_price_changes(wh: Warehouse) -> DataFrame:
    """Price changes of the listing feed: (listing_id, effective_date, price, previous_price, direction).

    Prices are whole amounts; feed rows without a price state no price and
    are skipped.  The previous price is that of the listing's preceding feed
    row, or for its first one the scraped price when the listing's rows agree
    on a single price.  Only rows whose price differs are changes.  The
    window is per listing over its feed rows, which are few.
    """
    feed = (wh.source("listing_updates")
            .select("listing_id", "effective_date", price_full_amount("price").alias("price"))
            .filter(F.col("listing_id").isNotNull() & F.col("effective_date").isNotNull()
                    & F.col("price").isNotNull())
            .distinct())
    scraped = (listing_rows(wh).select(F.col("id").alias("listing_id"), price_full_amount("price").alias("_p"))
               .filter(F.col("_p").isNotNull()).groupBy("listing_id")
               .agg(F.min("_p").alias("_base"), F.count_distinct("_p").alias("_prices"))
               .filter(F.col("_prices") == 1).drop("_prices"))
    w = Window.partitionBy("listing_id").orderBy("effective_date", "price")
    seq = (feed.join(scraped, "listing_id", "left")
           .withColumn("previous_price", F.coalesce(F.lag("price").over(w), F.col("_base"))))
    changes = seq.filter(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changes.select("listing_id", "effective_date", "price", "previous_price",
                          F.when(F.col("price") > F.col("previous_price"), "up").otherwise("down").alias("direction"))


def price_change_effect(wh: Warehouse, days: int = 30) -> DataFrame:
    """Occupancy of the changed listing in the ``days`` days before and from each
    feed price change, per direction of change.

    Each change is expanded to its 2 x ``days`` window days (a fixed factor of
    the feed, not a pairing of rows) and joined to the per-day calendar on
    (listing, day), which spreads even the busiest listing over many keys.
    Days the calendar lacks are not counted.
    """
    events = feed_price_changes(wh)
    window_days = events.select(
        "listing_id", "direction",
        F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("_offset"), "effective_date")
    window_days = window_days.select("listing_id", "direction", (F.col("_offset") >= 0).alias("_after"),
                                     F.date_add("effective_date", F.col("_offset")).alias("date"))
    joined = window_days.join(listing_days(wh), ["listing_id", "date"])

    def side(after: bool, what: str):
        chosen = F.col("_after") if after else ~F.col("_after")
        value = F.lit(1) if what == "days" else F.col("booked")
        return F.sum(F.when(chosen, value).otherwise(0))

    sums = joined.groupBy("direction").agg(
        side(False, "days").alias("days_before"), side(False, "booked").alias("booked_before"),
        side(True, "days").alias("days_after"), side(True, "booked").alias("booked_after"))
    counts = events.groupBy("direction").agg(F.count(F.lit(1)).alias("changes"))
    out = counts.join(sums, "direction", "left")
    filled = {c: F.coalesce(c, F.lit(0)).cast("long") for c in
              ("days_before", "booked_before", "days_after", "booked_after")}
    out = out.withColumns(filled)
    return out.select(
        "direction", "changes", "days_before", "booked_before",
        F.try_divide(F.col("booked_before").cast("double"), F.col("days_before")).alias("occupancy_before"),
        "days_after", "booked_after",
        F.try_divide(F.col("booked_after").cast("double"), F.col("days_after")).alias("occupancy_after"))


def host_portfolio_revenue(wh: Warehouse) -> DataFrame:
    per_listing = (booked_facts(wh).groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("_days"), F.sum("sale_total").alias("_rev")))
    held = listing_rows(wh).select("host_id", F.col("id").alias("listing_id")).distinct()
    return (held.join(per_listing, "listing_id", "left").groupBy("host_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.coalesce(F.sum("_days"), F.lit(0)).cast("long").alias("booked_days"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("revenue")))


def reviews_by_month(wh: Warehouse) -> DataFrame:
    reviews = distinct_reviews(wh).withColumn("d", parse_ymd("date")).filter(F.col("d").isNotNull())
    per_listing = (reviews.groupBy("listing_id", F.year("d").alias("year"), F.month("d").alias("month"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    places = listing_locations(wh).select(F.col("id").alias("listing_id"), "country", "city").distinct()
    return (per_listing.join(places, "listing_id").groupBy("country", "city", "year", "month")
            .agg(F.sum("_n").alias("reviews"), F.countDistinct("listing_id").alias("listings")))


def reviewer_name_conflicts(wh: Warehouse) -> DataFrame:
    reviews = distinct_reviews(wh)
    names = (reviews.filter(F.col("reviewer_name").isNotNull()).groupBy("reviewer_id")
             .agg(F.countDistinct("reviewer_name").alias("names")).filter(F.col("names") >= 2))
    totals = reviews.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("reviews"))
    return names.join(totals, "reviewer_id").select("reviewer_id", "names", "reviews")


def review_text_clean(wh: Warehouse) -> DataFrame:
    out = distinct_reviews(wh).select("id", clean_comment("comments").alias("comments_clean"))
    return out.withColumn("chars", F.length("comments_clean"))


def approx_distinct_reviewers(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """Distinct reviewers per listing from a mergeable HyperLogLog sketch.

    The sketch keeps exact coupon lists for small counts and 2**lg_k
    registers beyond (relative standard error about 1.04 / 2**(lg_k/2)); it
    combines partially, so the listing holding a twentieth of all reviews
    costs one sketch per map task, not a shuffle of its rows.
    """
    return (wh.source("guest_reviews").groupBy("listing_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", lg_k)).alias("reviewers")))


def booked_price_histogram(wh: Warehouse) -> DataFrame:
    """(neighbourhood, price, n): booked calendar rows by whole price amount per neighbourhood."""
    cal = (wh.source("calendar_days").filter((F.col("available") == "f") & F.col("price").rlike("[0-9]"))
           .select("listing_id", price_full_amount("price").alias("price"))
           .filter(F.col("price").isNotNull()))
    per_listing = cal.groupBy("listing_id", "price").agg(F.count(F.lit(1)).alias("n"))
    hoods = listing_rows(wh).select(F.col("id").alias("listing_id"),
                                    F.col("neighbourhood_cleansed").alias("neighbourhood")).distinct()
    return per_listing.join(hoods, "listing_id").groupBy("neighbourhood", "price").agg(F.sum("n").alias("n"))


def price_quantiles(wh: Warehouse, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th-percentile booked nightly price per neighbourhood (nearest rank).

    Built on the price histogram: each neighbourhood's window holds one row
    per distinct price, not per booked night, so it is small and exact.
    """
    hist = booked_price_histogram(wh)
    w = Window.partitionBy("neighbourhood").orderBy("price")
    cum = hist.withColumns({"cum": F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                            "total": F.sum("n").over(Window.partitionBy("neighbourhood"))})
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * q), F.col("price"))).alias(f"p{int(q * 100)}")
             for q in quantiles]
    return cum.groupBy("neighbourhood").agg(F.max("total").cast("long").alias("n"), *picks)


def top_reviewed(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k listings with most review rows: one aggregation pass, then a distributed top-k."""
    counts = wh.source("guest_reviews").groupBy("listing_id").agg(F.count(F.lit(1)).alias("est_reviews"))
    return counts.orderBy(F.col("est_reviews").desc(), "listing_id").limit(k)
