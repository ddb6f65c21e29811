"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: node, root.

    Every turn links neighbours to the smallest node they know of, so that each
    component ends as a star. Turns grow with the logarithm of a component's
    size; only two sums per turn reach the driver. Edges from a node to itself
    are ignored; no edges give no rows.
    """
    edges = stored(spark, edges.where("a <> b").select("a", "b").distinct(), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a <> b").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        smaller = down.join(least, "a").select("b", "root").union(least.select("a", "root"))
        edges = stored(spark, smaller.toDF("a", "b").where("a <> b").distinct(), "components")
    return edges.union(edges.select("b", "b")).distinct().toDF("node", "root")
