"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``a``, ``b`` long edges; the
    component is its smallest node.

    Each round every node joins the neighbour, or itself, that comes first in
    a fresh random order, and the edges move to what was joined. A fixed share
    of nodes goes each round whatever the graph's shape, so chains and stars
    both end after a logarithmic number of rounds.
    """
    left = stored(_tidy(edges), "edges")
    merged: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda c: F.xxhash64(F.col(c), F.lit(len(merged)))
        both = left.union(left.select("b", "a"))
        near = both.groupBy("a").agg(F.min_by("b", F.struct(order("b"), "b")).alias("b"))
        into = F.when(F.struct(order("b"), "b") < F.struct(order("a"), F.col("a").alias("b")), F.col("b")).otherwise(F.col("a"))
        step = stored(near.select(F.col("a").alias("node"), into.alias("into")), "merged")
        merged.append(step)
        moved = left.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
        left = stored(_tidy(moved.select(F.col("a2").alias("a"), F.col("b2").alias("b"))), "edges")
    if not merged:
        return left.toDF("node", "component")
    found = merged[0]
    for step in merged[1:]:
        later = step.toDF("into", "next")
        found = found.join(later, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    found = stored(found, "found")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
