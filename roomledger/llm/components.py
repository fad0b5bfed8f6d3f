"""Connected components of a link table, without gathering links or components anywhere.

Alternates two steps until nothing changes: every node's larger neighbours are re-linked to its smallest neighbour,
then every node's smaller neighbours are.  Each component ends as a star around its smallest id, after a number of
steps that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch


def _relink_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct())


def _relink_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, component)`` for each id that is not the smallest of its component.

    ``links`` has the long columns ``a`` and ``b`` in any direction; links with a null end or of a node to itself
    say nothing and are ignored.  An empty table gives an empty result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = scratch.write(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("id", "component")
        before = state
        links = _relink_smaller(_relink_larger(links))
