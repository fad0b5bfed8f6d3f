"""Projection, union and join helpers with the warehouse's null rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the requested columns that exist, in the requested order; skip the rest silently."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, null-filling missing columns, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   right_keys: list[str] | None = None) -> DataFrame:
    """Join on several columns where null matches null; right-hand key columns are dropped."""
    right_keys = right_keys or keys
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = reduce(lambda x, y: x & y,
                  [left[a].eqNullSafe(r[f"__r_{b}"]) for a, b in zip(keys, right_keys)])
    joined = left.join(r, cond, how)
    keep_right = [c for c in right.columns if c not in right_keys]
    return joined.select(*[left[c] for c in left.columns],
                         *[F.col(f"__r_{c}").alias(c) for c in keep_right])


def top_k_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str,
                 method: str = "rank") -> DataFrame:
    """Rows whose rank (or dense rank) under ``order`` is at most ``k``; ties kept.

    Spark plans the filter on a ranking window as a WindowGroupLimit: every
    partition keeps its own top k before one task ranks the survivors, so the
    single-task step sees at most k rows (plus ties) per input partition.
    """
    from pyspark.sql import Window

    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).filter(F.col(rank_col) <= k)
