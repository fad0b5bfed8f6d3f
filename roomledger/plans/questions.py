"""Business questions over the star schema.

Each function takes a :class:`Warehouse` (plus parameters) and returns a
DataFrame.  Full rankings use the distributed :func:`global_rank`; top-k
questions filter a ranking window, which Spark plans as a per-partition
WindowGroupLimit before the final single-task rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import percent_text
from roomledger.operators.keys import global_rank
from roomledger.operators.relational import join_null_safe, top_k_ranked
from roomledger.plans.facts import booked_facts
from roomledger.plans.warehouse import Warehouse

DEFAULT_YEAR = 2025
LONG_STAY_NIGHTS = 30


def rank_by_sale(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    """Listing versions ranked by booked revenue in ``year``.

    Groups by the version and its sale amount, so a price change splits a
    listing into several ranked rows.  Null revenue ranks first.
    """
    per_version = (booked_facts(wh).filter(F.col("year") == year)
                   .groupBy("listing_dim_id", "listing_id", "sale_total")
                   .agg(F.sum("sale_total").alias("revenue")))
    names = wh.table("listing_dim").select("listing_dim_id", "name")
    rows = per_version.join(names, "listing_dim_id").select(
        "listing_id", "name", F.lit(year).alias("year"), "revenue")
    ranked = global_rank(rows, ["revenue"], [F.col("revenue").desc_nulls_first()], "rev_ranking",
                         wh.stage_path("rank_by_sale"))
    return ranked.select("listing_id", "name", "year", "revenue", "rev_ranking")


def rank_by_rev_fact(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    """Listing versions ranked by yearly revenue summed from the monthly revenue fact."""
    rev = wh.table("booking_rev_fact").filter(F.col("year") == year)
    per_version = rev.groupBy("listing_id", "price").agg(F.sum("total_revenue").alias("total_revenue_year"))
    names = wh.table("listing_dim").select("listing_id", "price", "name")
    rows = join_null_safe(per_version, names, ["listing_id", "price"])
    rows = (rows.groupBy("listing_id", "price", "name")
            .agg(F.first("total_revenue_year").alias("total_revenue_year"))
            .select("listing_id", "name", F.lit(year).alias("date_year"), "total_revenue_year"))
    ranked = global_rank(rows, ["total_revenue_year"], [F.col("total_revenue_year").desc_nulls_first()],
                         "rev_ranking", wh.stage_path("rank_by_rev_fact"))
    return ranked.select("listing_id", "name", "date_year", "total_revenue_year", "rev_ranking")


def excellent_reviews(wh: Warehouse, k: int = 10) -> DataFrame:
    """Top-k listings by review count among those whose rounded average
    accuracy, communication and rating are 10, 10 and 100 (missing scores count 0)."""
    groups = (wh.table("review_fact")
              .groupBy("listing_id", "name", F.col("price_int").alias("price"))
              .agg(F.count(F.lit(1)).alias("number_excellent_review"),
                   F.round(F.avg("review_scores_accuracy")).alias("acc"),
                   F.round(F.avg("review_scores_communication")).alias("com"),
                   F.round(F.avg("review_scores_rating")).alias("rat"))
              .filter((F.col("acc") == 10) & (F.col("com") == 10) & (F.col("rat") == 100)))
    top = top_k_ranked(groups, [F.col("number_excellent_review").desc()], k, "ranking")
    return top.select("listing_id", "name", "price", "number_excellent_review", "ranking")


def excellent_reviews_nulls_kept(wh: Warehouse, k: int = 10) -> DataFrame:
    """As :func:`excellent_reviews`, but averages ignore missing scores instead of counting 0."""
    groups = (wh.table("review_fact").groupBy("listing_id")
              .agg(F.count(F.lit(1)).alias("reviews"),
                   F.round(F.avg("accuracy_raw")).alias("acc"),
                   F.round(F.avg("communication_raw")).alias("com"),
                   F.round(F.avg("rating_raw")).alias("rat"))
              .filter((F.col("acc") == 10) & (F.col("com") == 10) & (F.col("rat") == 100)))
    top = top_k_ranked(groups, [F.col("reviews").desc()], k, "rank")
    return top.select("listing_id", "reviews", "rank")


def long_stay_share(wh: Warehouse, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """Per neighbourhood, the percentage of the year's booking facts (booked or
    not) whose listing allows stays over 30 nights; top k by dense rank."""
    facts = wh.table("booking_fact").filter(F.col("year") == year)
    shares = (facts.groupBy("neighborhood")
              .agg(F.count_if(F.col("maximum_nights") > LONG_STAY_NIGHTS).alias("_long"),
                   F.count(F.lit(1)).alias("_all"))
              .withColumn("percentage", F.col("_long").cast("double") / F.col("_all") * 100))
    top = top_k_ranked(shares, [F.col("percentage").desc()], k, "ranking", "dense_rank")
    return top.select("neighborhood", "percentage", percent_text("percentage").alias("percentage_text"),
                      "ranking")


def long_stay_share_booked(wh: Warehouse, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """Share of *booked* days allowing stays over 30 nights, per neighbourhood within its city."""
    facts = booked_facts(wh).filter(F.col("year") == year)
    shares = (facts.groupBy("country", "city", "neighborhood")
              .agg(F.count_if(F.col("maximum_nights") > LONG_STAY_NIGHTS).alias("_long"),
                   F.count(F.lit(1)).alias("_all"))
              .withColumn("share", F.lit(100.0) * F.col("_long") / F.col("_all")))
    top = top_k_ranked(shares, [F.col("share").desc()], k, "rank", "dense_rank")
    return top.select("country", "city", "neighborhood", "share", percent_text("share").alias("share_text"),
                      "rank")


def monthly_revenue_by_sale_total(wh: Warehouse) -> DataFrame:
    """Booked revenue per listing and month from each fact's own sale amount."""
    return (booked_facts(wh).groupBy("listing_id", "year", F.col("month_name").alias("month"))
            .agg(F.sum("sale_total").alias("revenue"), F.count(F.lit(1)).alias("booked_days")))


def avg_price_overall(wh: Warehouse) -> DataFrame:
    """Mean version price over the listing dimension (nulls ignored)."""
    return wh.table("listing_dim").agg(F.avg("price").alias("avg_price"),
                                       F.count("price").alias("n_priced"))
