"""Declared schemas of the source files and typed readers.

Sources are read with an explicit schema, never an inferred one: inference
costs an extra pass and drifts between files.  Column selection and filters
applied by callers reach the Parquet scan (ReadSchema / PushedFilters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LISTING_COMMON = [
    ("id", T.LongType()),
    ("listing_url", T.StringType()),
    ("last_scraped", T.StringType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("host_id", T.LongType()),
    ("host_name", T.StringType()),
    ("host_is_superhost", T.StringType()),
    ("host_response_time", T.StringType()),
]
_LISTING_TAIL = [
    ("neighbourhood_cleansed", T.StringType()),
    ("property_type", T.StringType()),
    ("room_type", T.StringType()),
    ("accommodates", T.IntegerType()),
    ("amenities", T.StringType()),
    ("price", T.StringType()),
    ("minimum_nights", T.IntegerType()),
    ("maximum_nights", T.IntegerType()),
    ("instant_bookable", T.StringType()),
    ("number_of_reviews", T.IntegerType()),
    ("review_scores_rating", T.DoubleType()),
    ("review_scores_accuracy", T.DoubleType()),
    ("review_scores_communication", T.DoubleType()),
]


def _schema(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # City file A carries country and city columns.
    "listings_a": _schema(_LISTING_COMMON + [("country", T.StringType()), ("city", T.StringType())]
                          + _LISTING_TAIL),
    # City file B has a free-text host location instead.
    "listings_b": _schema(_LISTING_COMMON + [("host_location", T.StringType())] + _LISTING_TAIL),
    "calendar_days": _schema([
        ("listing_id", T.LongType()), ("date", T.StringType()), ("available", T.StringType()),
        ("price", T.StringType()), ("adjusted_price", T.StringType()),
        ("minimum_nights", T.IntegerType()), ("maximum_nights", T.IntegerType())]),
    "guest_reviews": _schema([
        ("listing_id", T.LongType()), ("id", T.LongType()), ("date", T.StringType()),
        ("reviewer_id", T.LongType()), ("reviewer_name", T.StringType()), ("comments", T.StringType())]),
    "date_rows": _schema([
        ("date_key", T.IntegerType()), ("full_date", T.DateType()), ("day_num_in_month", T.IntegerType()),
        ("month_name", T.StringType()), ("year", T.IntegerType())]),
    "host_updates": _schema([
        ("host_id", T.LongType()), ("host_name", T.StringType()), ("host_is_superhost", T.StringType()),
        ("host_response_time", T.StringType()), ("updated_at", T.TimestampType())]),
    "listing_updates": _schema([
        ("listing_id", T.LongType()), ("name", T.StringType()), ("property_type", T.StringType()),
        ("room_type", T.StringType()), ("price", T.StringType()), ("accommodates", T.StringType()),
        ("amenities", T.StringType()), ("description", T.StringType()), ("effective_date", T.DateType())]),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)


def source_path(folder: str, name: str) -> str:
    """Location of a source table inside a source folder (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(folder, name))


def stack_listings(listings_a: DataFrame, listings_b: DataFrame) -> DataFrame:
    """Both city files stacked by column name; columns a file lacks are null.

    ``source`` tells the file ('a' or 'b').  Repeats are kept.
    """
    return (listings_a.withColumn("source", F.lit("a"))
            .unionByName(listings_b.withColumn("source", F.lit("b")), allowMissingColumns=True))


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked listing rows of both city files (see :func:`stack_listings`)."""
    return stack_listings(read_source(spark, folder, "listings_a"), read_source(spark, folder, "listings_b"))
