"""Connected components of a graph given as pairs, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written


def connected(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``pairs`` (``a``, ``b``).

    Each round points every node to the smallest neighbour, first among all its neighbours and then
    among the smaller ones, until all point to their root. Rounds grow with the logarithm of a
    component's size, and each is written to the shared checkpoint folder.
    """
    edges = written(
        pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        star = both.where("low > high").join(least, "high").select(
            F.col("low").alias("high"), F.least("least", "high").alias("low")
        )
        star = written(star.distinct())
        least = star.groupBy("high").agg(F.min("low").alias("least"))
        edges = written(
            star.join(least, "high")
            .select(F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")), F.struct("high", F.col("least").alias("low")))).alias("e"))
            .select("e.*")
            .where("high <> low")
            .distinct()
        )
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
