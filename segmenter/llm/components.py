"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenter.llm.scratch import written


def components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``edges (a LONG, b LONG)``;
    ``component_id`` is the smallest id that links reach.

    Alternates two rewrites until only stars are left: each node sends its
    larger neighbours to its smallest one, then its smaller neighbours. Both
    keep the components and end, after about log(n) rounds, in stars around
    the smallest id. Edges stay distributed; only a count is fetched."""
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not only_stars(edges):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(star(star(both, larger=True), larger=False), "edges")
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)


def only_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour ``b`` or only larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("smaller")).union(
        edges.select(F.col("b").alias("id"), F.lit(None).cast("long").alias("smaller"))
    )
    nodes = ends.groupBy("id").agg(
        F.min("smaller").alias("least"), F.max("smaller").alias("most"), F.bool_or(F.col("smaller").isNull()).alias("has_larger")
    )
    return nodes.where("least <> most OR (least IS NOT NULL AND has_larger)").count() == 0


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or all its smaller) neighbours, and the node
    itself, to its smallest neighbour. Joins with the aggregated minimum
    instead of collecting neighbours, so a hub's edges can be split."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = edges.join(least, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least.select("a", F.col("m").alias("b"))).distinct()
    return moved.where("a <> b")
