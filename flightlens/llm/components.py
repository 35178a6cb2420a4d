"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``: the smallest node it reaches.

    Each pass links every node's neighbours to the smallest of them (union-find's path shortening,
    done for all nodes at once), until each node hangs on its component directly; the number of
    passes grows with the logarithm of the longest chain.  Nothing but a count comes to the driver.
    Nulls and loops are ignored.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(),
        "components",
    )
    while _open_nodes(edges):
        edges = stored(_to_smaller(_to_larger(edges)), "components")
    return edges


def _open_nodes(edges: DataFrame) -> int:
    """How many nodes have several parents, or a parent and children."""
    ends = edges.select(F.col("node").alias("id"), F.lit(1).alias("parents"), F.lit(0).alias("children"))
    ends = ends.unionByName(
        edges.select(F.col("component").alias("id"), F.lit(0).alias("parents"), F.lit(1).alias("children"))
    )
    roles = ends.groupBy("id").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    return roles.where("parents > 1 or parents = 1 and children = 1").agg(F.count("*")).first()[0]


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.where("component > node")
        .join(least, "node")
        .select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    return (
        edges.join(least, "node")
        .select(
            F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(F.col("component")).alias("node"),
            F.col("least").alias("component"),
        )
        .distinct()
    )
