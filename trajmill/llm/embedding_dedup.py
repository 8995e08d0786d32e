"""Embedding near-duplicate detection using a pigeonhole subspace join that finds every pair above a cosine threshold.

Identical vectors are deduplicated first. The distinct vectors are rotated and split into low-dimensional blocks,
and each block is range-joined within its share of the squared distance: across tasks on a grid whose resolution
grows with the vector count, and within a task by a sweep along one axis. Each candidate pair is assigned to the
first block that matches it, where its cosine is verified. Tasks emit link counts and spanning trees, never all pairs.
"""

import functools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.llm.components import UnionFind, with_component_id
from trajmill.llm.rows import join_to_groups, numbered
from trajmill.llm.subspaces import Subspaces, normalize_vectors
from trajmill.scratch import materialize

CELL_ROWS = 2048
TILE_ROWS = 4096
CHUNK_ROWS = 128

_CELL_KEY = ["space", "block", "cell"]


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    block_dims: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same dimension and ``group_col`` whose cosine similarity is at least ``min_cosine``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows linked directly, including
    duplicate rows), ``component_id`` (the minimum non-null id in its connected component) and ``kept`` (whether
    its id equals ``component_id``). A row has no links if its group is null, or if its vector is null, empty, zero
    or contains a null or non-finite value. ``block_dims`` and ``seed`` affect performance only, not the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")
    group = vectors[group_col] if group_col else F.lit(0)
    rows = vectors.select(
        vectors[id_col].alias("id"),
        group.alias("group"),
        vectors[vector_col].alias("vector"),
    )
    is_valid = F.coalesce(
        F.col("group").isNotNull() & _is_finite_nonzero(F.col("vector")), F.lit(False)
    )
    invalid_df = rows.where(~is_valid).select(
        "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
    )

    valid_df = numbered(
        rows.where(is_valid).withColumn("digest", F.sha2(F.to_json("vector"), 256))
    )
    nodes = valid_df.groupBy("digest", "group", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    nodes = numbered(nodes.withColumn("dims", F.size("vector"))).withColumn(
        "node", F.col("row")
    )

    matches = materialize(
        _range_join(
            nodes,
            partial(Subspaces, min_cosine=min_cosine, block_dims=block_dims, seed=seed),
        )
    )
    edges = matches.where(F.col("node") != F.col("root")).select(
        F.col("node").alias("high"), F.col("root").alias("low")
    )
    labelled = with_component_id(
        nodes.select("node", "id", "digest", "group", "copies"), edges
    )
    labelled = labelled.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")

    linked_df = join_to_groups(
        valid_df,
        labelled.select("digest", "group", n_links, "component_id"),
        ["digest", "group"],
    )
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return (
        linked_df.select(invalid_df.columns)
        .union(invalid_df)
        .withColumn("kept", is_kept)
        .withColumnRenamed("id", id_col)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )


def _range_join(nodes: DataFrame, geometry: Callable[[int], Subspaces]) -> DataFrame:
    """Return (``node``, ``links``, ``root``) rows: a node's partial link count and a node in the same component."""
    halvings = F.ceil(F.log2(F.ceil(F.count("*") / CELL_ROWS))).alias("halvings")
    spaces = nodes.groupBy("group", "dims").agg(F.min("node").alias("space"), halvings)
    grid_nodes = join_to_groups(nodes, spaces, ["group", "dims"]).select(
        "node", "vector", "dims", "space", "halvings"
    )
    schema = "node long, space long, block long, cell long, at_home boolean"
    assignments = numbered(
        grid_nodes.mapInArrow(partial(_assign_cells, geometry), schema)
    )

    # Join the vectors last so that the replicated vectors are shuffled only once.
    tiles = _split_into_tiles(assignments).join(
        nodes.select("node", "vector", "copies"), "node"
    )
    subspaces_by_dims: dict[int, Subspaces] = {}

    def process_tile(tile: pa.Table) -> pa.Table:
        if (dims := len(tile["vector"][0])) not in subspaces_by_dims:
            subspaces_by_dims[dims] = geometry(dims)
        return _compare_tile(subspaces_by_dims[dims], tile.sort_by("node"))

    return tiles.groupBy(*_CELL_KEY, "tile").applyInArrow(
        process_tile, "node long, links long, root long"
    )


def _assign_cells(
    geometry: Callable[[int], Subspaces], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    geometry = functools.cache(geometry)
    for batch in batches:
        indices_by_grid = (
            batch.select(["dims", "halvings"])
            .to_pandas()
            .groupby(["dims", "halvings"])
            .indices
        )
        for (dims, halvings), grid_indices in indices_by_grid.items():
            subspaces = geometry(dims)
            for chunk in map(batch.take, _split_into_chunks(grid_indices)):
                for block, points in enumerate(
                    subspaces.project(_to_unit_vectors(chunk["vector"]))
                ):
                    indices, cells, is_primary = subspaces.place(
                        block, points, halvings
                    )
                    key_columns = {
                        name: chunk[name].take(indices) for name in ("node", "space")
                    }
                    blocks = np.full(len(cells), block)
                    yield pa.record_batch(
                        key_columns
                        | {"block": blocks, "cell": cells, "at_home": is_primary}
                    )


def _split_into_tiles(assignments: DataFrame) -> DataFrame:
    """Split each cell's comparison matrix (primary nodes by all assigned nodes) into tiles of bounded size.

    Each node is replicated to one column of tiles as a ``guest``. In its primary cell (``at_home``), it is also
    replicated to one row of tiles as a ``host``.
    """
    sizes = assignments.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if("at_home") / TILE_ROWS).alias("height"),
        F.ceil(F.count("*") / TILE_ROWS).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    column_tiles = F.sequence(column, height * width - 1, width)
    row_tiles = F.sequence(row * width, row * width + width - 1)
    return (
        join_to_groups(assignments, sizes.where(height > 0), _CELL_KEY)
        .withColumn(
            "tile",
            F.explode(
                F.when(
                    F.col("at_home"), F.array_union(column_tiles, row_tiles)
                ).otherwise(column_tiles)
            ),
        )
        .withColumns(
            {
                "host": F.col("at_home") & (F.floor(tile / width) == row),
                "guest": tile % width == column,
            }
        )
        .select(*_CELL_KEY, "tile", "node", "at_home", "host", "guest")
    )


def _compare_tile(subspaces: Subspaces, tile: pa.Table) -> pa.Table:
    """Sweep-join a tile's ``host`` and ``guest`` rows, then count and union the verified pairs.

    The tile must be sorted by node.
    """
    block = tile["block"][0].as_py()
    nodes, copies, is_primary = (
        tile[name].to_numpy() for name in ("node", "copies", "at_home")
    )
    unit_vectors = _to_unit_vectors(tile["vector"].combine_chunks())
    points = subspaces.project(unit_vectors)
    position = points[block][:, -1]
    radius = subspaces.radii[block] + 1
    order = np.argsort(position)
    left_indices, right_indices = (
        order[tile[role].to_numpy()[order]] for role in ("host", "guest")
    )

    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for left in _split_into_chunks(left_indices):
        start, stop = np.searchsorted(
            position[right_indices],
            [position[left[0]] - radius, position[left[-1]] + radius],
        )
        right = right_indices[start:stop]
        candidates = subspaces.within_budget(
            block, points[block][left], points[block][right]
        )
        # A pair of primary nodes appears twice with the sides swapped, so keep only one ordering.
        candidates &= np.where(is_primary[right], right, len(nodes)) > left[:, None]
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]
        linked = candidates & (
            unit_vectors[left] @ unit_vectors[right].T >= subspaces.min_cosine
        )
        for prev_block in range(block):
            if linked.any():
                linked &= ~subspaces.within_budget(
                    prev_block, points[prev_block][left], points[prev_block][right]
                )
        link_counts[left] += linked @ copies[right]
        link_counts[right] += copies[left] @ linked
        rows, columns = np.nonzero(linked)
        union_find.unite(left[rows], right[columns])
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[union_find.root]}
    ).filter(link_counts > 0)


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return normalize_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _split_into_chunks(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + CHUNK_ROWS]
        for start in range(0, len(indices), CHUNK_ROWS)
    ]
