"""Guests who ask to be forgotten: their ids, names and comments leave the warehouse, their reviews still count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.relational import join_null_safe
from roomledger.plans.warehouse import Warehouse, table_builder
from roomledger.sources.ingest import conform_reviews
from roomledger.sources.store import materialise

PERSONAL = ["reviewer_id", "reviewer_name", "comments"]


@table_builder("reviews")
def build_reviews(wh: Warehouse) -> DataFrame:
    return conform_reviews(wh.source("guest_reviews"))[0]


@table_builder("quarantined_reviews")
def build_quarantined_reviews(wh: Warehouse) -> DataFrame:
    return conform_reviews(wh.source("guest_reviews"))[1]


def _said() -> Column:
    """A digest of name and comment, so that long comments needn't be shuffled to find a reviewer row."""
    return F.unhex(F.sha2(F.to_json(F.struct("reviewer_name", "comments")), 256)).alias("said")


def keyed_review_fact(wh: Warehouse) -> DataFrame:
    """The review fact with the key of each review's reviewer row, which holds when name and comment are gone."""
    facts = wh.table("review_fact")
    if "reviewer_dim_id" in facts.columns:
        return facts
    reviews = wh.table("reviews").select(F.col("id").alias("review_id"), "reviewer_id", _said())
    reviewers = wh.table("reviewer_dim").select("reviewer_dim_id", "reviewer_id", _said())
    keys = join_null_safe(reviews, reviewers, ["reviewer_id", "said"]).select("review_id", "reviewer_dim_id")
    return join_null_safe(facts, keys, ["review_id"], "left")


def erase_guests(wh: Warehouse, guests: DataFrame) -> list[str]:
    """Empty the personal columns of ``guests`` (reviewer_id) in every table that has them, as one change.

    No row is removed or merged, and facts point at the reviewer rows they pointed at before.  Files that this warehouse
    object wrote and that hold the old values are deleted.  Returns the folders of earlier sessions that still hold
    them: those are for whoever keeps the storage to delete, once no reader has them open.
    """
    tables = {name: wh.table(name) for name in ("reviews", "quarantined_reviews", "reviewer_dim")}
    tables["review_fact"] = keyed_review_fact(wh)
    new = {}
    with wh.staging():
        # Written first, so the planner knows how few they are and needn't shuffle every comment to find theirs.
        asked = materialise(guests.select("reviewer_id").where("reviewer_id is not null").distinct(), wh.stage_path("asked"))
        for name, rows in tables.items():
            marked = rows.join(asked.withColumn("asked", F.lit(True)), "reviewer_id", "left")
            new[name] = wh.write_aside(name, marked.select(*[
                F.when(F.col("asked").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns]))
    return wh.replace(new)


def reviews_with_guests(wh: Warehouse) -> DataFrame:
    """Every review fact with what its reviewer row tells of the guest."""
    facts = keyed_review_fact(wh).select("review_id", "listing_id", "date", "review_scores_rating", "reviewer_dim_id")
    return facts.join(wh.table("reviewer_dim"), "reviewer_dim_id", "left").select(
        "review_id", "listing_id", "date", *PERSONAL, "review_scores_rating")
