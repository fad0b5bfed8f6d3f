"""Dense surrogate keys and global ranking without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.
That is fine for a few hundred rows but not for a fact table or a ranking of
every listing.  Both operators here use the same distributed scheme:

1. (optionally) sort globally -- a range-partitioned sort, so partition i
   holds the i-th range of the order and rows inside it are sorted;
2. tag every row with its partition number and its position inside the
   partition (``monotonically_increasing_id`` packs both) and *write* the
   tagged rows, so the tags are fixed even if a task is re-run elsewhere;
3. count rows per partition (one row per partition), turn the counts into
   start offsets, and broadcast that table -- its size is bounded by the
   number of partitions, not by the data;
4. key = offset of the row's partition + its position inside it + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.relational import join_null_safe
from roomledger.sources.store import materialise

_PART, _ID = "_part", "_row_id"


def _local_position() -> Column:
    # monotonically_increasing_id = (partition index << 33) + record number in the partition
    return F.col(_ID) - F.shiftleft(F.col(_PART).cast("long"), 33)


def stage_in_order(df: DataFrame, path: str, order: list[Column] | None = None) -> DataFrame:
    """Write ``df`` (globally sorted by ``order`` when given) with partition and position tags."""
    src = df.orderBy(*order) if order else df
    tagged = src.select(F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ID),
                        *[F.col(c) for c in df.columns])
    return materialise(tagged, path)


def _offsets(staged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Exclusive running totals per partition, in partition order (one row per partition)."""
    per_part = staged.groupBy(_PART).agg(*[expr.alias(name) for name, expr in sums.items()])
    w = Window.orderBy(_PART)
    return per_part.select(_PART, *[(F.sum(name).over(w) - F.col(name)).alias(f"{name}_before")
                                    for name in sums])


def with_dense_key(df: DataFrame, key_col: str, stage_path: str,
                   order: list[Column] | None = None) -> DataFrame:
    """``df`` with ``key_col`` = 1..N, each once; in ``order`` when given.

    The returned frame reads the written stage, so keys never change when it
    is re-evaluated.  Callers usually write the result as the dimension table.
    """
    staged = stage_in_order(df, stage_path, order)
    offsets = _offsets(staged, {"_n": F.count(F.lit(1))})
    return (staged.join(F.broadcast(offsets), _PART)
            .select((F.col("_n_before") + _local_position() + 1).alias(key_col),
                    *[F.col(c) for c in df.columns]))


def global_rank(df: DataFrame, key_cols: list[str], order: list[Column], rank_col: str,
                stage_path: str, method: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = SQL RANK() or DENSE_RANK() over ``order`` across all rows.

    ``order`` must be a total order on ``key_cols`` (the columns it sorts by).
    Rows are first reduced to distinct keys with their counts (a partial,
    skew-proof aggregation), the distinct keys are ranked with the staged
    offset scheme, and ranks join back on the keys (null equals null).
    """
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    staged = stage_in_order(counts, stage_path, order)
    offsets = _offsets(staged, {"_keys": F.count(F.lit(1)), "_rows": F.sum("_n")})
    within = Window.partitionBy(_PART).orderBy(_ID).rowsBetween(Window.unboundedPreceding, -1)
    if method == "dense_rank":
        value = F.col("_keys_before") + _local_position() + 1
    elif method == "rank":
        value = F.col("_rows_before") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1
    else:
        raise ValueError(f"unknown ranking method {method!r}")
    ranks = (staged.join(F.broadcast(offsets), _PART)
             .select(*key_cols, value.cast("int").alias(rank_col)))
    return join_null_safe(df, ranks, key_cols)
