"""Ingestion: read sources with declared schemas, validate, quarantine what
does not fit, and write typed staging tables.

Every ingest returns (result, quarantine); nothing is dropped silently: the
row counts of both add up to the input's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import parse_ymd, price_first_run
from roomledger.sources.store import materialise
from roomledger.sources.tables import SOURCE_SCHEMAS, read_source, stack_listings

LISTING_STAGING_COLUMNS = [
    "source", "id", "name", "host_id", "host_name", "host_is_superhost", "host_response_time", "country",
    "city", "host_location", "neighbourhood_cleansed", "property_type", "room_type", "accommodates",
    "amenities", "description", "price", "price_int", "minimum_nights", "maximum_nights", "instant_bookable",
    "review_scores_rating", "review_scores_accuracy", "review_scores_communication"]


def _split(df: DataFrame, ok) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok")


def conform_listings(listings_a: DataFrame, listings_b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stacked listing rows tagged by file with parsed price; invalid rows apart.

    Invalid: null id, or a price that is present but holds no digit.
    """
    rows = stack_listings(listings_a, listings_b).withColumn("price_int", price_first_run("price"))
    ok = F.col("id").isNotNull() & (F.col("price").isNull() | F.col("price_int").isNotNull())
    good, bad = _split(rows, ok)
    return good.select(*LISTING_STAGING_COLUMNS), bad


def conform_calendar(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct typed (listing_id, date, available, booked) and quarantined rows.

    Dates must be yyyy-MM-dd and flags exactly 't' or 'f'.  A listing and day
    with both flags keeps both rows.
    """
    typed = calendar.withColumn("_date", parse_ymd("date"))
    good, bad = _split(typed, F.col("_date").isNotNull() & F.col("available").isin("t", "f"))
    out = (good.select("listing_id", F.col("_date").alias("date"), "available").distinct()
           .withColumn("booked", F.col("available") == "f"))
    return out, bad.drop("_date")


def conform_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per review id with a yyyy-MM-dd date; other rows quarantined."""
    typed = reviews.withColumn("_date", parse_ymd("date"))
    good, bad = _split(typed, F.col("_date").isNotNull())
    out = good.dropDuplicates(["id"]).select("id", "listing_id", F.col("_date").alias("date"), "reviewer_id",
                                             "reviewer_name", "comments")
    return out, bad.drop("_date")


def ingest_listings(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    good, bad = conform_listings(read_source(spark, source_dir, "listings_a"),
                                 read_source(spark, source_dir, "listings_b"))
    materialise(bad, f"{out_dir}/quarantine")
    return materialise(good, f"{out_dir}/table")


def ingest_calendar(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Typed calendar written partitioned by year and month (partition pruning for date filters).

    A month is written by as many tasks as its size asks for, so it has few files, and a hot one several.
    """
    good, bad = conform_calendar(read_source(spark, source_dir, "calendar_days"))
    materialise(bad, f"{out_dir}/quarantine")
    parts = good.withColumns({"year": F.year("date"), "month": F.month("date")})
    out = materialise(parts.hint("rebalance", "year", "month"), f"{out_dir}/table", ["year", "month"])
    return out.select("listing_id", "date", "available", "booked")


def ingest_reviews(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    good, bad = conform_reviews(read_source(spark, source_dir, "guest_reviews"))
    materialise(bad, f"{out_dir}/quarantine")
    return materialise(good, f"{out_dir}/table")


# Delimited-text options that keep every value: quoted fields may span lines,
# quotes are doubled, edge blanks are kept, null is an unquoted empty field and
# an empty string is a quoted one, and no text (such as 'NA') means null.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "quoteAll": "false", "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    # The parser hands an unquoted empty field over as the null marker and a
    # quoted one as the empty value; the two must differ for '' to survive,
    # so the reading side's null marker is a NUL character (a field holding
    # exactly one NUL would also read as null).
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["nullValue"] = "\u0000"
    opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).csv(path)


def csv_roundtrip(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write guest reviews as delimited text and read them back with the declared schema."""
    write_csv(read_source(spark, source_dir, "guest_reviews"), f"{out_dir}/reviews_csv")
    return read_csv(spark, f"{out_dir}/reviews_csv", SOURCE_SCHEMAS["guest_reviews"])
