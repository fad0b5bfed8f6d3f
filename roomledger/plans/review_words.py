"""What guests say about one neighbourhood more than about the rest of its city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions import clean_comment
from roomledger.plans.dims import listing_locations
from roomledger.plans.facts import distinct_reviews
from roomledger.plans.warehouse import Warehouse


def typical_words(reviews: DataFrame, places: DataFrame, least: int, top: int) -> DataFrame:
    """Per (city, neighborhood) the words whose reviews lie there more than elsewhere in the city.

    ``reviews`` has a row per review (listing_id, comments), ``places`` tells where listings are.  Only words in at least
    ``least`` reviews of the neighbourhood take part; ties at the end of the ranking all stay.

    Words are counted for places, not listings, so that few counts leave the tasks that read the reviews.
    """
    areas = (places.where("city is not null").select("listing_id", F.explode(F.array(
        F.struct("city", "neighborhood", F.lit(False).alias("whole_city")),
        F.struct("city", F.lit(None).cast("string").alias("neighborhood"), F.lit(True).alias("whole_city")))).alias("area"))
        .groupBy("listing_id").agg(F.collect_set("area").alias("areas")))
    found = F.array_distinct(F.regexp_extract_all(F.lower(clean_comment("comments")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = (reviews.join(areas, "listing_id").select("areas", F.explode(found).alias("word")).select("word", F.inline("areas"))
              .groupBy("city", "neighborhood", "whole_city", "word").agg(F.count("*").alias("reviews_here")))
    in_city = F.max(F.when(F.col("whole_city"), F.col("reviews_here"))).over(Window.partitionBy("city", "word"))
    here = counts.withColumn("reviews_city", in_city).where(~F.col("whole_city") & (F.col("reviews_here") >= least))
    ranked = (here.withColumn("share", F.col("reviews_here") / F.col("reviews_city"))
              .withColumn("ranking", F.rank().over(Window.partitionBy("city", "neighborhood").orderBy(F.desc("share")))))
    return ranked.where(F.col("ranking") <= top).select("city", "neighborhood", "word", "reviews_here", "reviews_city", "share", "ranking")


def neighbourhood_review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten words (and ties) most typical of each neighbourhood's reviews; a word counts once per review."""
    wh = Warehouse.shared(spark, source_dir)
    reviews = distinct_reviews(wh).select("listing_id", "comments")
    return typical_words(reviews, listing_locations(wh).withColumnRenamed("id", "listing_id"), least=20, top=10)
