"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.lineage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of `edges(a, b)`; a component is named by its smallest id.

    Alternates two rewrites of the edge table until it no longer changes: the
    larger neighbours of each id, then its smaller ones, are linked to the
    smallest id around it. Ids with very many neighbours stay spread over
    tasks, since only minima are grouped. An empty edge table gives no rows.
    """
    pairs = saved(_downward(edges.select("a", "b")))
    state = _checksum(pairs)
    while True:
        pairs = saved(_to_smaller(_to_larger(pairs)))
        before, state = state, _checksum(pairs)
        if state == before:
            return (
                pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
                .union(pairs.select("b", "b"))
                .distinct()
            )


def _downward(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller id, without loops."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _to_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(moved.union(least.select("a", F.col("least").alias("b"))))


def _checksum(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(pairs.agg(F.count("a"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())
