"""Data-quality reports: nulls, shapes, key uniqueness, referential integrity,
duplicate change-feed keys.

Each report is one aggregation pass per table.  Referential-integrity checks aggregate
the referencing side *before* the lookup (one row per referenced value),
so a value held by a third of all rows costs one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, nulls) for every column, one pass per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        one = df.agg(*aggs)
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])
        frames.append(one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                                 F.inline(pairs))
                      .select("table_name", "column_name", "rows", "nulls"))
    return _union(frames)


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns, distinct_first) per table."""
    frames = []
    for name, df in tables.items():
        first = df.columns[0]
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(first).alias("distinct_first"))
                      .select(F.lit(name).alias("table_name"), "rows",
                              F.lit(len(df.columns)).alias("columns"), "distinct_first"))
    return _union(frames)


def pk_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring in two or more rows: n_rows, and n_distinct full rows among them."""
    frames = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        counts = counts.filter(F.col("n_rows") >= 2)
        # Whole rows, texts included, are compared only where a key repeats.
        repeated = df.join(counts.select(F.col("key_value").alias(key)), key, "left_semi")
        distinct_rows = (repeated.distinct().groupBy(F.col(key).alias("key_value"))
                         .agg(F.count(F.lit(1)).alias("n_distinct")))
        frames.append(counts.join(distinct_rows, "key_value")
                      .select(F.lit(name).alias("table_name"), F.col("key_value").cast("long"),
                              "n_rows", "n_distinct"))
    return _union(frames)


def reference_orphans(name: str, referencing: DataFrame, column, referenced: DataFrame,
                      ref_column: str) -> DataFrame:
    """(relationship, rows, orphans) for one reference; null references are orphans."""
    per_value = referencing.groupBy(F.col(column).alias("_v") if isinstance(column, str)
                                    else column.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    targets = referenced.select(F.col(ref_column).alias("_t")).distinct()
    joined = per_value.join(targets, per_value["_v"] == targets["_t"], "left")
    return joined.agg(F.sum("_n").alias("rows"),
                      F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("orphans")
                      ).select(F.lit(name).alias("relationship"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                               F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"))


def duplicate_keys(feed_name: str, feed: DataFrame, key: str) -> DataFrame:
    """Keys of a change feed carrying two or more distinct rows (exact repeats count once)."""
    return (feed.distinct().groupBy(F.col(key).alias("key_id")).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") >= 2)
            .select(F.lit(feed_name).alias("feed"), F.col("key_id").cast("long"), "n_rows"))


def assert_unique_keys(delta: DataFrame, keys: list[str], what: str = "delta") -> None:
    """Fail when a change set holds two rows for one key.

    A merge that changed one target row twice would depend on row order;
    the guard makes such input an error instead.  Callers that allow exact
    repeats remove them first.
    """
    dup = delta.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} holds several rows for key {dup[0].asDict()}")
