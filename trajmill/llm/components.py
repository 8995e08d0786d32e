"""Connected components of the near-duplicate graph, computed without collecting it to the driver."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.scratch import materialize
from trajmill.skew import skew_join

EDGE_SCHEMA = "high long, low long"
BATCHES_PER_CONTRACTION = 64


class UnionFind:
    """Vectorized union-find over the indices in ``range(size)``."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union each (``src``, ``dst``) pair. Afterwards ``root`` maps each index to its component's minimum."""
        while (is_disjoint := self.root[src] != self.root[dst]).any():
            src = self.root[src[is_disjoint]]
            dst = self.root[dst[is_disjoint]]
            np.minimum.at(self.root, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents

    def edges(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, mapping indices to the sorted ids in ``nodes``."""
        is_non_root = nodes != nodes[self.root]
        return pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[self.root[is_non_root]]}
        )


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` column: the minimum ``id`` in each ``node``'s connected component, including its own."""
    nodes_with_root = nodes.join(
        contract_to_stars(edges).toDF("node", "root"), "node", "left"
    )
    nodes_with_root = materialize(
        nodes_with_root.withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    return skew_join(nodes_with_root, component_ids, ["root"], ["node"]).drop("root")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges (``high`` > ``low``) until every node points directly to the minimum node of its component.

    Alternates the small-star and large-star steps of Kiveris et al. (SoCC 2014), so long chains converge in few
    iterations. The small-star step runs union-find over many nodes' edges at once. It is partitioned by ``high``,
    which distributes a very large component evenly. Both sides of the large-star join are materialized so that
    Spark can split skewed join keys.
    """
    while True:
        edges = materialize(
            edges.repartition("high")
            .sortWithinPartitions("high")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        edges = edges.join(unconverged, "low", "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes (as ``low``) with degree > 1 and a smaller neighbour, plus their minimum neighbour (``least``)."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    node_stats = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("low").alias("least")
    )
    node_stats = node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    )
    return node_stats.select(F.col("node").alias("low"), "least")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of sorted edges to stars, carrying over its last node, which may have more edges to come."""
    carryover = []
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.hstack(
            [
                [batch["high"].to_numpy(), batch["low"].to_numpy()]
                for batch in carryover + chunk
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.unite(*node_indices.reshape(2, -1))
        contracted = union_find.edges(nodes)
        yield contracted[:-1]
        carryover = [contracted[-1:]]
    yield from carryover
