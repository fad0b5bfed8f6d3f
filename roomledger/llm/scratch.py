"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: when an executor is lost, its tasks re-read the table instead of recomputing
everything before it.  Tables live under ``spark.checkpoint.dir``; ``drop`` removes one that this object wrote
once nothing reads it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import warehouse_root


class Scratch:
    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = warehouse_root(spark, label)
        self._written: list[str] = []
        self._gone: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads it back."""
        path = f"{self.root}/{len(self._written)}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _paths(self, tables: tuple[DataFrame, ...]) -> set[str]:
        """Folders of written tables that ``tables`` read."""
        files = [file for table in tables for file in table.inputFiles()]
        return {path for path in self._written if any(f"{path}/" in file for file in files)}

    def _delete(self, paths: set[str]) -> None:
        for path in paths - self._gone:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._gone.add(path)

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` returned."""
        self._delete(self._paths(tables))

    def keep(self, *tables: DataFrame) -> None:
        """Delete every table written so far but those that ``tables`` read."""
        self._delete(set(self._written) - self._paths(tables))

    def write_keyed(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        """Write ``df`` with a number for each row; return the written table and the name of the new column."""
        key = "row_key"
        while key in {column.lower() for column in df.columns}:
            key += "_"
        return self.write(df.withColumn(key, F.monotonically_increasing_id()), name), key


def narrow_to(df: DataFrame, ids: DataFrame, key: str, *, keep: bool = True,
              max_broadcast_rows: int = 500_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (or, with ``keep=False``, is not) among the distinct ``ids``.

    ``ids`` is a written table with the one column ``key``.  Up to ``max_broadcast_rows`` of them (a few megabytes)
    go to every executor, so the wide rows of ``df`` stay where they are; a larger set is joined by shuffling.
    """
    if ids.count() <= max_broadcast_rows:
        ids = F.broadcast(ids)
    return df.join(ids, key, "left_semi" if keep else "left_anti")
