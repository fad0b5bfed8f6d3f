"""Which ids a table has loaded, as bitmaps, so that new rows need no look-up in the table.

The bitmaps are written ahead of the rows they stand for.  An id without its bit is therefore new for certain; one with
it may come from a run that stopped before its rows were written, and is looked up in the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.store import append_table, table_exists


def mark_ids(rows: DataFrame, key: str, path: str) -> None:
    """Add the ids of rows about to be written: 4 KB for each range of 32,768 ids that has any."""
    append_table(rows.groupBy(F.bitmap_bucket_number(key).alias("range"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")), path)


def split_by_marks(spark: SparkSession, rows: DataFrame, key: str, path: str) -> tuple[DataFrame, DataFrame]:
    """``(new, perhaps loaded)`` rows, by the bitmaps under ``path``; without any, all are perhaps loaded."""
    if not table_exists(spark, path):
        return rows.limit(0), rows
    marks = spark.read.parquet(path).groupBy("range").agg(F.bitmap_or_agg("bits").alias("bits"))
    at = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1, F.lit(False))
    tested = (rows.withColumn("range", F.bitmap_bucket_number(key)).join(marks, "range", "left")
              .withColumn("marked", marked).drop("range", "bits"))
    return tested.where(~F.col("marked")).drop("marked"), tested.where("marked").drop("marked")


def absent_rows(spark: SparkSession, rows: DataFrame, key: str, table: DataFrame | None, marks: str) -> DataFrame:
    """``rows`` whose id is not in ``table``, a column of ids named as ``key``."""
    if table is None:
        return rows
    new, perhaps = split_by_marks(spark, rows, key, marks)
    return new.unionByName(perhaps.join(table.distinct(), key, "left_anti"))
