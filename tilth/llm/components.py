"""Compute connected components using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tilth.llm.joins import attach
from tilth.storage.scratch import stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` is an undirected edge list with two integer columns. Duplicate edges, self-loops and edges with a
    null endpoint are ignored.

    Edges are oriented from the larger node to the smaller. Each iteration links a node's parents to the smallest
    of them, then shortcuts each edge to the grandparent, as in the small-star and large-star steps of Kiveris et al.
    (2014). The edge count never grows, path lengths halve, and iteration stops when every component is a star.
    """
    left, right = col("left"), col("right")
    oriented_cols = [
        greatest(left, right).alias("node"),
        least(left, right).alias("parent"),
    ]
    edges_df = stage(
        pairs_df.toDF("left", "right")
        .where(left != right)
        .select(*oriented_cols)
        .distinct(),
        "edges",
    )
    while True:
        endpoints_df = edges_df.select(
            stack(lit(2), "node", "parent", "parent", lit(None)).alias("node", "parent")
        )
        nodes_df = stage(
            endpoints_df.groupBy("node").agg(
                F.min("parent").alias("lowest"), count("*").alias("degree")
            ),
            "nodes",
        )
        if not nodes_df.where(col("lowest").isNotNull() & (col("degree") > 1)).count():
            return edges_df.withColumnRenamed("parent", "root")
        edges_df = stage(_compress_paths(edges_df, nodes_df), "edges")


def _compress_paths(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    relinked_df = attach(edges_df, nodes_df, "node", "degree").select(
        child.alias("child"), col("lowest").alias("node")
    )
    compressed_df = attach(relinked_df, nodes_df, "node", "degree").select(
        "child", coalesce("lowest", "node")
    )
    return compressed_df.toDF("node", "parent").distinct()
