"""Connected components of one graph per target."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.scratch import materialize
from trajmill.skew import with_group_aggregate

# Once no graph has more than this many edges, each is labelled in a single task.
ONE_TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``target``, ``a``, ``b``), return each ``node``'s ``component``, identified by its smallest node.

    Nodes that are their own component ID may be omitted. Large graphs are contracted by alternating large-star
    and small-star steps (Kiveris et al., SoCC 2014), which take a logarithmic number of passes regardless of
    graph diameter.
    """
    edges = materialize(_orient_edges(edges, "a", "b"))
    while (
        edges.groupBy("target").count().agg(F.max("count")).first()[0] or 0
    ) > ONE_TASK_EDGES:
        if _is_star_forest(edges):
            return edges.toDF("target", "node", "component")
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.groupBy("target").applyInPandas(
        _label_components, "target string, node string, component string"
    )


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient each edge from its ``high`` to its ``low`` endpoint, dropping self-loops and duplicates."""
    oriented = edges.select(
        "target",
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return oriented.where(F.col("high") != F.col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.toDF("target", "node", "neighbour").union(
        edges.select("target", "low", "high")
    )
    min_endpoint = F.least("node", "neighbour")
    neighbourhoods = with_group_aggregate(
        symmetric_edges, ["target", "node"], ["neighbour"], "least", F.min, min_endpoint
    )
    return _orient_edges(
        neighbourhoods.where(F.col("neighbour") > F.col("node")), "neighbour", "least"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbourhoods = with_group_aggregate(
        edges, ["target", "high"], ["low"], "least", F.min, F.col("low")
    )
    return _orient_edges(
        neighbourhoods.withColumn("node", F.explode(F.array("high", "low"))),
        "node",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        "target", F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("target", "node").agg(
        F.count("*").alias("degree"), F.sum("is_high").alias("n_down")
    )
    return degrees.where((F.col("n_down") > 0) & (F.col("degree") > 1)).isEmpty()


def _label_components(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["high"], edges["low"]]), sort=True)
    endpoints = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame(
        {"target": edges["target"].iloc[0], "node": nodes, "component": nodes[root]}
    )
