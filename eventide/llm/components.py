"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stage


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest of them and the node itself.

    With ``larger`` the neighbours above the node move, otherwise those below it. Both keep
    the components; alternating them turns each one into a star around its smallest node.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    centres = stage(edges.groupBy("high").agg(F.min("low").alias("to")).select("high", F.least("high", "to").alias("to")), "centres")
    moved = edges.join(centres, "high")
    if larger:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("to").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("to").alias("low")).unionByName(
            centres.select("high", F.col("to").alias("low"))
        )
    return moved.where("high <> low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has the bigint columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Every round is written to the shared folder, so a lost executor costs one round at most.
    """
    edges = stage(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct(), "edges"
    )
    before = None
    while True:
        edges = stage(_hook(stage(_hook(edges, larger=True), "large"), larger=False), "small")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = after
