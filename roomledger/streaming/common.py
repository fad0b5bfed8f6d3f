"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.sources.tables import SOURCE_SCHEMAS


def stream_source(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a file stream with its declared schema.

    The table may be one Parquet file or a folder (of any depth) of them; the
    path is given as a pattern so both forms work.  New files appearing later
    are new data.
    """
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def upsert_by_key(previous: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not in ``changed``, plus ``changed``."""
    if previous is None:
        return changed
    return previous.join(changed.select(*keys), keys, "left_anti").unionByName(changed)


def ids_absent(rows: DataFrame, table: DataFrame | None, key: str) -> DataFrame:
    if table is None:
        return rows
    return rows.join(table.select(key).distinct(), key, "left_anti")
