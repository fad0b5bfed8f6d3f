"""Where a listing's guests stayed as well: what to recommend when it is booked out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.session import warehouse_root
from roomledger.sources.store import materialise
from roomledger.sources.tables import read_source


def _overlap(shared: Column) -> Column:
    return shared / (F.col("guests") + F.col("other_guests") - shared)


def _best(rows: DataFrame, top: int) -> DataFrame:
    return rows.withColumn("ranking", F.rank().over(Window.partitionBy("listing_id").orderBy(F.desc("overlap")))).where(F.col("ranking") <= top)


def shared_guests(visits: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings with a common guest in ``visits``, in both directions, with all guests they share."""
    there = visits.select("reviewer_id", F.col("listing_id").alias("other_listing_id"))
    once = (visits.join(there, "reviewer_id").where("listing_id < other_listing_id")
            .groupBy("listing_id", "other_listing_id").agg(F.count("*").alias("n")))
    both = once.select("listing_id", "other_listing_id", "n").union(once.select("other_listing_id", "listing_id", "n"))
    others = listings.select(*[F.col(c).alias(f"other_{c}") for c in listings.columns])
    shared = F.col("n") + F.size(F.array_intersect("busy", "other_busy"))
    return (both.join(listings, "listing_id").join(others, "other_listing_id")
            .select("listing_id", "other_listing_id", shared.alias("shared_guests"), _overlap(shared).alias("overlap")))


def alike_listings(listings: DataFrame, enough: DataFrame, top: int) -> DataFrame:
    """Listings that may rank among the ``top`` by their busy guests alone.

    Listings with the same busy guests and as many guests overlap equally with any other, so these kinds are ranked in
    place of listings.  Only the kinds that can still reach a listing's ``enough`` are spelt out.
    """
    kinds = listings.where(F.size("busy") > 0).groupBy("busy", "guests").agg(F.count("*").alias("members"))
    guest = kinds.withColumn("guest", F.explode("busy"))
    other = guest.select("guest", *[F.col(c).alias(f"other_{c}") for c in kinds.columns])
    kind = Window.partitionBy("busy", "guests")
    ahead = F.sum("other_members").over(kind.orderBy(F.desc("overlap"))) - F.sum("other_members").over(
        Window.partitionBy("busy", "guests", "overlap"))
    pairs = (guest.join(other, "guest").groupBy("busy", "guests", "other_busy", "other_guests")
             .agg(F.count("*").alias("shared_guests"), F.first("other_members").alias("other_members"))
             .withColumn("overlap", _overlap(F.col("shared_guests"))).withColumn("ahead", ahead)
             .where(F.col("ahead") <= top))  # the listing itself may be one of those ahead
    others = listings.select(*[F.col(c).alias(f"other_{c}") for c in listings.columns])
    return (listings.join(enough, "listing_id", "left").join(pairs, ["busy", "guests"])
            .where("enough is null or overlap >= enough").join(others, ["other_busy", "other_guests"])
            .where("listing_id != other_listing_id").select("listing_id", "other_listing_id", "shared_guests", "overlap"))


def most_shared_guests(visits: DataFrame, scratch: str, top: int = 5, many: int = 100) -> DataFrame:
    """For each listing the ``top`` others (and ties) by guests of both over guests of either.

    ``visits`` holds distinct (listing_id, reviewer_id).  Guests of up to ``many`` listings pair those listings.  A busier
    guest would pair a growing share of all listings, so busy guests are compared as sets instead; the result is the
    same for any ``many``.
    """
    busy = visits.groupBy("reviewer_id").agg(F.count("*").alias("n")).where(F.col("n") > many).select("reviewer_id", F.lit(True).alias("is_busy"))
    visits = materialise(visits.join(busy, "reviewer_id", "left"), f"{scratch}/visits")
    listings = materialise(visits.groupBy("listing_id").agg(
        F.count("*").alias("guests"), F.array_sort(F.collect_set(F.when(F.col("is_busy"), F.col("reviewer_id")))).alias("busy")), f"{scratch}/listings")
    near = materialise(_best(shared_guests(visits.where("is_busy is null").drop("is_busy"), listings), top), f"{scratch}/near").drop("ranking")
    enough = near.groupBy("listing_id").agg(F.when(F.count("*") >= top, F.min("overlap")).alias("enough"))
    found = near.unionByName(alike_listings(listings, enough, top)).groupBy("listing_id", "other_listing_id").agg(
        F.max("shared_guests").alias("shared_guests"), F.max("overlap").alias("overlap"))
    return _best(found, top)


def listings_also_visited(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five listings (and ties) whose guests overlap most with each listing's own; repeated reviews change nothing."""
    visits = read_source(spark, source_dir, "guest_reviews").select("listing_id", "reviewer_id").dropna().distinct()
    return most_shared_guests(visits, warehouse_root(spark, "also-visited"))
