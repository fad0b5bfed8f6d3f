"""Writing and reading warehouse tables as Parquet folders.

A table version is written once to a fresh folder and never overwritten:
maintenance writes a new version next to the one it reads, so a failed or
restarted job never sees a half-replaced table.  Spark's file commit protocol
makes each write all-or-nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"  # reviews and descriptions, most of the bytes, take far less than by Parquet's default in Spark


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table folder (all-or-nothing)."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialise(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return a DataFrame reading it back (cuts the lineage)."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table folder as new files (one all-or-nothing job); existing files are untouched."""
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable table folder exists at ``path``."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
