"""New keys for the listing dimension, with both facts moved to them as one change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.keys import with_dense_key
from roomledger.plans.facts import facts_by_day, facts_by_month
from roomledger.plans.warehouse import Warehouse

FACTS = {"booking": "booking_fact", "review": "review_fact"}


def swap_listing_keys(wh: Warehouse) -> None:
    """Give every listing version a new key and let both facts follow.

    The three new tables are written beside the old ones and take their place in one catalog record, so readers see
    all old or all new keys, and a run that stops before that changes nothing.  The old tables are removed last.
    """
    old = wh.table("listing_dim")
    order = [F.col("listing_id"), F.col("listing_dim_id").desc()]
    keyed = wh.write_aside("listing_dim", with_dense_key(
        old.withColumnRenamed("listing_dim_id", "_old"), "listing_dim_id", wh.stage_path("listing_keys"), order))
    keys = wh.read_aside(keyed).select(F.col("_old").alias("listing_dim_id"), F.col("listing_dim_id").alias("_new"))
    new = {"listing_dim": wh.write_aside("listing_dim", wh.read_aside(keyed).select(*old.columns))}

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(keys, "listing_dim_id", "left").withColumn("listing_dim_id", F.col("_new")).drop("_new")

    bookings, reviews = wh.table("booking_fact"), wh.table("review_fact")
    # By month, as days would each be sorted again by the folder they come from.
    new["booking_fact"] = wh.write_aside("booking_fact", facts_by_day(moved(facts_by_month(bookings))).select(*bookings.columns))
    new["review_fact"] = wh.write_aside("review_fact", moved(reviews).select(*reviews.columns))
    wh.replace(new)


def facts_per_version(wh: Warehouse) -> DataFrame:
    """Rows of each fact per listing, name and price of the version they point at."""
    versions = wh.table("listing_dim").select("listing_dim_id", "listing_id", "name", "price")
    counted = None
    for label, name in FACTS.items():
        rows = (wh.table(name).groupBy("listing_dim_id").agg(F.count("*").alias("n")).join(versions, "listing_dim_id", "left")
                .groupBy(F.lit(label).alias("fact"), "listing_id", "name", "price").agg(F.sum("n").alias("fact_rows")))
        counted = rows if counted is None else counted.unionByName(rows)
    return counted
