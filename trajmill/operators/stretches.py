"""Chunks of consecutive frames as dense arrays, for geometry that needs all atoms of a frame.

Each task packs its positions into arrays by chunk before the shuffle, so Spark shuffles and sorts one row per array
instead of one per atom. Each chunk is joined to one copy of its topology, and its size is independent of run length.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trajmill.keys import BOX, FRAME, SYSTEM, XYZ
from trajmill.skew import repartition_by_row_count, laned_join

CHUNK_KEYS = [*SYSTEM, "stretch"]
ATOM_LIST_TYPE = "array<struct<atom_id: bigint, x: double, y: double, z: double>>"

_PACKED_COLUMNS = ["frame", "atom_id", *XYZ]

# Batches whose contiguous runs have at least this mean length are packed in place, without hashing or copying.
_MIN_ROWS_PER_RUN = 64


class Stretch(NamedTuple):
    """A chunk: ``frames`` headers, ``atoms`` sorted by id, and coordinates (``places``) by frame, atom and axis."""

    frames: pa.Table
    atoms: pa.Table
    places: np.ndarray

    @property
    def box(self) -> np.ndarray:
        """The box edge lengths, with shape ``(n_frames, 1, 3)`` to broadcast against ``places``."""
        return np.column_stack([self.frames[edge].to_numpy() for edge in BOX])[:, None]

    def flag(self, name: str) -> np.ndarray:
        """Return a boolean atom column as a mask, treating nulls as false."""
        return self.atoms[name].fill_null(False).to_numpy()

    def vectors(self, prefix: str) -> np.ndarray:
        """Stack the atom columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z`` into an ``(n_atoms, 3)`` array."""
        return np.column_stack([self.atoms[prefix + axis].to_numpy() for axis in XYZ])

    def only(self, mask: np.ndarray) -> "Stretch":
        """Return a chunk with the same frames and only the atoms selected by ``mask``."""
        return Stretch(
            self.frames, self.atoms.filter(mask), self.places.compress(mask, axis=1)
        )

    def molecules(self) -> Iterator[np.ndarray]:
        """Yield a matrix of atom indices for each molecule size, with one row per molecule."""
        mol_ids = self.atoms["mol_id"].to_numpy()
        order = np.argsort(mol_ids, kind="stable")
        _, starts, sizes = np.unique(
            mol_ids[order], return_index=True, return_counts=True
        )
        for size in np.unique(sizes):
            yield order[starts[sizes == size, None] + np.arange(size)]

    def atom_lists(self) -> pa.ListArray:
        """Return one ``ATOM_LIST_TYPE`` array of atom ids and coordinates per frame."""
        atom_ids = np.tile(self.atoms["atom_id"].to_numpy(), len(self.frames))
        atoms = pa.StructArray.from_arrays(
            [atom_ids, *self.places.reshape(-1, 3).T.copy()], ["atom_id", *XYZ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(self.frames) + 1) * len(self.atoms), atoms
        )


Kernel = Callable[[Stretch], Sequence[np.ndarray | pa.Array]]


def frame_chunk_id(n_frames: int) -> Column:
    """Return a frame's chunk id for chunks of ``n_frames``. As in Arrow, the division truncates towards zero."""
    return F.expr(f"frame DIV {n_frames}").alias("stretch")


def with_topologies(chunks: DataFrame, topologies: DataFrame) -> DataFrame:
    """Join each chunk to its system's single row of ``topologies``. Salting spreads a long run across many tasks."""
    # Force a sort-merge join: topologies compress so well that the planner, which uses file size, might broadcast them.
    return laned_join(
        chunks, topologies.hint("merge"), SYSTEM, F.shiftright("stretch", 5)
    )


def map_frame_chunks(
    positions: DataFrame,
    atoms: DataFrame,
    headers: DataFrame,
    kernel: Kernel,
    fields: str,
    n_frames: int,
    n_rows: int,
) -> DataFrame:
    """Apply ``kernel`` to chunks of up to ``n_frames`` and append its output, the DDL ``fields``, to ``headers``.

    Every atom in ``atoms`` must have a position in every frame that has a header; duplicates and other positions are
    ignored. ``n_rows`` is the estimated number of positions.
    """
    chunk_id = frame_chunk_id(n_frames)
    headers = headers.select(*FRAME, "time_ps", *BOX)
    schema = StructType([*headers.schema, *StructType.fromDDL(fields)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def collect_structs(df: DataFrame, name: str) -> Column:
        return F.collect_list(F.struct(*df.drop(*SYSTEM).columns)).alias(name)

    def apply_kernel(packed_positions: pa.Table, metadata: pa.Table) -> pa.Table:
        if not len(metadata):
            return arrow_schema.empty_table()
        chunk = _assemble_chunk(packed_positions, metadata)
        system_columns = [
            pa.repeat(metadata[key][0], len(chunk.frames)) for key in SYSTEM
        ]
        # Extreme box or coordinate values can overflow, which only affects their own frame.
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.table(
                [*system_columns, *chunk.frames.columns, *kernel(chunk)],
                schema=arrow_schema,
            )

    rows = positions.select(*SYSTEM, *_PACKED_COLUMNS)
    packed_schema = rows.select(
        *SYSTEM, chunk_id, *[F.array(name).alias(name) for name in _PACKED_COLUMNS]
    ).schema.toNullable()
    packed_positions = repartition_by_row_count(
        rows.mapInArrow(partial(_pack_positions, n_frames), packed_schema),
        n_rows,
        *CHUNK_KEYS,
    )
    chunks = headers.groupBy(*SYSTEM, chunk_id).agg(collect_structs(headers, "headers"))
    chunk_metadata = with_topologies(
        chunks, atoms.groupBy(*SYSTEM).agg(collect_structs(atoms, "atoms"))
    )
    return (
        packed_positions.groupBy(*CHUNK_KEYS)
        .cogroup(chunk_metadata.groupBy(*CHUNK_KEYS))
        .applyInArrow(apply_kernel, schema)
    )


def _pack_positions(
    n_frames: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.append_column(
            "stretch", pc.divide(batch["frame"].cast(pa.int64()), n_frames)
        )
        boundaries = _find_chunk_boundaries(rows)
        if (len(boundaries) - 1) * _MIN_ROWS_PER_RUN <= len(rows):
            list_arrays = [
                pa.ListArray.from_arrays(boundaries, rows[name])
                for name in _PACKED_COLUMNS
            ]
            yield pa.record_batch(
                [*rows.select(CHUNK_KEYS).take(boundaries[:-1]).columns, *list_arrays],
                [*CHUNK_KEYS, *_PACKED_COLUMNS],
            )
        else:
            groups = pa.table(rows).group_by(CHUNK_KEYS, use_threads=False)
            packed_positions = groups.aggregate(
                [(name, "list") for name in _PACKED_COLUMNS]
            )
            yield from packed_positions.rename_columns(
                [*CHUNK_KEYS, *_PACKED_COLUMNS]
            ).to_batches()


def _find_chunk_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row offsets at which the chunk key changes, plus the start and end of the batch."""
    key_changed = reduce(
        pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in CHUNK_KEYS)
    ).fill_null(True)
    return np.union1d(
        [0, len(batch)], np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
    )


def _assemble_chunk(packed_positions: pa.Table, metadata: pa.Table) -> Stretch:
    def index_by_key(name: str, key: str) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_struct_array(pc.list_flatten(metadata[name]))
        keys, first_indices = np.unique(table[key].to_numpy(), return_index=True)
        return (
            table.take(first_indices),
            pc.index_in(pc.list_flatten(packed_positions[key]), pa.array(keys))
            .fill_null(-1)
            .to_numpy(),
        )

    (frames, frame_indices), (atoms, atom_indices) = index_by_key(
        "headers", "frame"
    ), index_by_key("atoms", "atom_id")
    # Unmatched frames and atoms have index -1, so their positions go to a padding row and column that are dropped.
    coords = np.full((len(frames) + 1, len(atoms) + 1, 3), np.nan)
    for axis_index, axis in enumerate(XYZ):
        coords[frame_indices, atom_indices, axis_index] = pc.list_flatten(
            packed_positions[axis]
        ).to_numpy()
    return Stretch(frames, atoms, coords[:-1, :-1].copy())
