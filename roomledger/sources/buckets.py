"""Tables that are cut into buckets by key, so that a batch rewrites only the buckets it touches.

Each batch writes the buckets it changes to a new folder, and then a small record that names the current folder of every
bucket.  Readers follow the newest record, so a batch counts wholly or not at all, and a stopped run goes on after the
last one.  The other buckets' files stay as they are.  Many small batches can be written by one job: each has a record of
its own, and they share folders, in which every row names the batches it holds for.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "number long, digest string, schema string, folders array<string>"


class BucketedTable:
    def __init__(self, spark: SparkSession, folder: str, keys: list[str], buckets: int = 16):
        self.spark, self.folder, self.keys, self._buckets = spark, folder.rstrip("/"), keys, buckets

    def records(self, condition: str = "true") -> list:
        """The records of all batches, the newest first: their number, the digest given to ``write`` and the folders."""
        try:
            return (self.spark.read.schema(_RECORD).json(f"{self.folder}/_commits/*").where(condition)
                    .where("folders is not null").orderBy(F.desc("number")).collect())
        except AnalysisException:
            return []

    def committed(self, number: int) -> bool:
        return bool(self.records(f"number = {number}"))

    def bucket(self) -> Column:
        """The bucket that a row lies in."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._buckets)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that the keys of ``rows`` lie in."""
        return {r[0] for r in rows.select(self.bucket()).distinct().collect()}

    def current(self, before: int | None = None, only: set[int] | None = None) -> DataFrame | None:
        """The newest table, or the newest from ahead of batch ``before``; of the buckets ``only``, where given."""
        found = self.records("true" if before is None else f"number < {before}")
        if not found:
            return None
        schema = StructType.fromJson(json.loads(found[0]["schema"]))
        folders = [f for i, f in enumerate(found[0]["folders"]) if f and (only is None or i in only)]
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        if "_since" not in schema.names:
            return rows
        number = found[0]["number"]
        return rows.where(f"(_since is null or _since <= {number}) and (_until is null or _until > {number})").drop("_since", "_until")

    def write(self, number: int, rows: DataFrame, only: set[int] | None = None, digest: str = "") -> None:
        """Record batch ``number``, after which ``rows`` are all there is in the buckets ``only`` (or in the table)."""
        before = self.records(f"number < {number}")
        folders = list(before[0]["folders"]) if before and only is not None else [None] * self._buckets
        found = self._write_buckets(number, rows)
        for bucket in range(self._buckets) if only is None else only:
            folders[bucket] = found.get(bucket)
        self._record([(number, digest, rows.schema.json(), folders)])

    def write_batches(self, rows: DataFrame, batches: dict[int, tuple[set[int], str]]) -> None:
        """Record several batches, given with the buckets and the digest of each.

        ``rows`` are all there is in these buckets after any of the batches: each holds from batch ``_since`` until ahead
        of batch ``_until``, where null sets no bound.  So a row that many batches leave as it is is written once.
        """
        first = min(batches)
        before = self.records(f"number < {first}")
        folders = list(before[0]["folders"]) if before else [None] * self._buckets
        written, records = self._write_buckets(first, rows), []
        for number, (only, digest) in sorted(batches.items()):
            for bucket in only:
                folders[bucket] = written.get(bucket)
            records.append((number, digest, rows.schema.json(), list(folders)))
        self._record(records)

    def _write_buckets(self, number: int, rows: DataFrame) -> dict[int, str]:
        """Write ``rows`` to a new folder, and return the part of it that holds each bucket."""
        path = f"{self.folder}/{number:08d}-{uuid.uuid4().hex[:8]}"
        dealt = rows.withColumn("_bucket", self.bucket())
        dealt.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        files = self.spark.read.schema(dealt.schema).parquet(path).inputFiles()
        return {int(m[2]): m[1] for file in files if (m := re.match(r"(.*?/_bucket=(\d+))/", file))}

    def _record(self, records: list[tuple]) -> None:
        record = self.spark.createDataFrame(records, _RECORD)
        record.coalesce(1).write.mode("overwrite").json(f"{self.folder}/_commits/{records[0][0]:08d}")
