"""Connected components using DataFrame joins and aggregations.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It never collects adjacency lists or increases the edge count, and the
number of iterations is logarithmic in the length of a chain.
"""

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
)

from touchcredit.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two columns of the same orderable type. Self-loops, duplicate edges and edges with
    a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").where(col("a") != col("b"))
    links = checkpoint(
        valid_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    # Checkpoint so that downstream joins read directly from two shuffles, which lets Spark split
    # the skewed partition of a high-degree node.
    return checkpoint(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = links.join(
        _find_min_neighbours(links).toDF("root", "lowest"), "root", "left"
    )
    return checkpoint(joined.select("node", coalesce("lowest", "root").alias("root")))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(links)
    neighbour_links = (
        links.join(min_neighbours, "node")
        .where(col("root") != col("lowest"))
        .select("root", "lowest")
    )
    return checkpoint(
        neighbour_links.union(min_neighbours).toDF("node", "root").distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = links.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return node_stats.where("is_leaf = 1 AND degree > 1").count() == 0
