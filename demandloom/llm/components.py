"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from demandloom.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for the non-root nodes of an undirected ``left``, ``right`` edge list.

    A component's id is its smallest node (the root), which is omitted from the output. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star; neither increases the edge count.
    Both sides of each join are materialized so that adaptive query execution can split the skewed
    partitions of high-degree nodes.
    """
    edges = input_edges.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("id", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour must have degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return materialize(joined.select("high", coalesce("smallest", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour, replacing the edges between them."""
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges), "high")
    return materialize(
        joined.select(node.alias("high"), col("smallest").alias("low")).distinct()
    )
