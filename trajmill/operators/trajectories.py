"""Validation of raw coordinates, and the single entry point through which analyses access them.

A position is *valid* if its atom is in the topology and its coordinates are finite. A frame is *valid*
(status ``sound``) if it has a header with a finite time and a valid box, and a valid position for every
topology atom. All analyses use valid frames only.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trajmill.functions.bitsets import bit_mask, word_index
from trajmill.functions.geometry import has_valid_box
from trajmill.functions.numeric import is_finite
from trajmill.keys import ATOM, BOX, FRAME, PARTITIONED_FRAME, SYSTEM, XYZ
from trajmill.operators.ordering import OrderedGroups
from trajmill.operators.stretches import (
    ATOM_LIST_TYPE,
    CHUNK_KEYS,
    Kernel,
    map_frame_chunks,
    frame_chunk_id,
    with_topologies,
)
from trajmill.scratch import materialize
from trajmill.session import run_concurrently
from trajmill.skew import fits_broadcast, repartition_by_row_count, skew_join

# A frame is flagged as heavily duplicated (``is_flooded``) if any 64-atom bitset word has more rows than this.
OVERSIZED_FRAME_ROWS = 512

# A topology that is too large to broadcast is replicated once per chunk of this many frames.
FRAMES_PER_CHUNK = 16

# When frames are processed as arrays, those of small systems are batched up to this many positions per chunk.
POSITIONS_PER_CHUNK = 1 << 17

# Maximum number of distinct frame numbers to push down to the scan as an IN filter.
MAX_LISTED_FRAMES = 1000


def compute_frame_status(
    atoms: DataFrame, frames: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return ``status``, ``n_good``, ``n_rejected``, ``is_flooded`` and the header for each frame that has positions.

    Each frame's atoms are compared with the topology as bitsets, so the largest table is fully scanned but
    only one row per 64 atoms is shuffled.
    """
    word = word_index("atom_id").alias("word")
    bit = bit_mask("atom_id")
    topology_bitsets = atoms.groupBy(*SYSTEM, word).agg(F.bit_or(bit).alias("known"))
    system_sizes = topology_bitsets.groupBy(*SYSTEM).agg(
        F.sum(F.bit_count("known")).alias("n_atoms")
    )
    position_bitsets = positions.groupBy(*FRAME, word).agg(
        F.count("*").alias("n_rows"),
        F.bit_or(bit).alias("seen"),
        F.bit_or(F.when(is_finite(*XYZ), bit)).alias("finite"),
    )
    n_valid = F.coalesce(
        F.sum(F.bit_count(F.col("finite").bitwiseAND(F.col("known")))), F.lit(0)
    )
    counts = (
        skew_join(
            position_bitsets, topology_bitsets, [*SYSTEM, "word"], ["frame"], "left"
        )
        .groupBy(*FRAME)
        .agg(
            n_valid.alias("n_good"),
            (F.sum(F.bit_count("seen")) - n_valid).alias("n_rejected"),
            (F.max("n_rows") > OVERSIZED_FRAME_ROWS).alias("is_flooded"),
        )
    )
    status = (
        F.when(F.isnull("n_atoms"), "no_topology")
        .when(F.isnull("time_ps"), "no_header")
        .when(~(is_finite("time_ps") & has_valid_box()), "bad_header")
        .when(F.col("n_good") < F.col("n_atoms"), "incomplete")
        .otherwise("sound")
    )
    with_headers = counts.join(
        get_frame_headers(frames, "time_ps", *BOX), FRAME, "left"
    )
    return skew_join(with_headers, system_sizes, SYSTEM, ["frame"], "left").withColumn(
        "status", status
    )


def find_frame_gaps(status: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the ranges of frame numbers with no valid frame, and the number of invalid frames received in each.

    A run spans from the lowest to the highest frame number that has a header or positions.
    """
    known_frames = status.select(*FRAME).union(frames.select(*FRAME))
    # Add a valid sentinel frame just beyond each end, so that every gap lies between two valid frames.
    sentinels = known_frames.groupBy(*SYSTEM).agg(
        F.explode(F.array(F.min("frame") - 1, F.max("frame") + 1)).alias("frame")
    )
    padded_status = materialize(
        status.select(*FRAME, "status").union(
            sentinels.withColumn("status", F.lit("sound"))
        )
    )
    numbered = OrderedGroups.by_number(padded_status, SYSTEM, "frame").numbered()
    valid_frames = numbered.filter(F.col("status") == "sound").select(
        *FRAME, F.struct("frame", "position").alias("here")
    )
    consecutive_pairs = OrderedGroups.by_number(
        materialize(valid_frames), SYSTEM, "frame"
    ).with_next("here", "next")
    return consecutive_pairs.select(
        *SYSTEM,
        (F.col("here.frame") + 1).alias("first_frame"),
        (F.col("next.frame") - 1).alias("last_frame"),
        (F.col("next.position") - F.col("here.position") - 1).alias("n_unsound"),
    ).filter(F.col("first_frame") <= F.col("last_frame"))


def get_frame_headers(frames: DataFrame, *columns: str) -> DataFrame:
    """Return the given header columns, deduplicated by frame. Duplicate headers are assumed to be identical."""
    return frames.select(*FRAME, *columns).dropDuplicates(FRAME)


def place_atoms(
    positions: DataFrame,
    atoms: DataFrame,
    headers: DataFrame,
    n_atoms: int,
    n_rows: int,
) -> DataFrame:
    """Join positions to per-atom and per-frame columns in one shuffle, co-locating rows by ``PARTITIONED_FRAME``.

    The frame is the unit of work: its size depends on the molecule rather than the run length, so even the
    longest run is spread across all tasks. Downstream windows and aggregations within a frame need no shuffle.
    Each partition has few headers, so they use a shuffle hash join, which avoids sorting the positions.
    ``n_atoms`` is the topology row count, which decides whether to broadcast, and ``n_rows`` is the estimated position
    count. The topology join adds a shuffle only if it cannot be broadcast and ``n_rows`` is at most ``n_atoms``.
    """
    if not fits_broadcast(n_atoms) and n_rows > n_atoms:
        return _join_positions_by_chunk(positions, atoms, headers, n_rows)
    with_atoms = positions.join(
        atoms.hint("broadcast" if fits_broadcast(n_atoms) else "merge"), ATOM
    )
    with_headers = repartition_by_row_count(with_atoms, n_rows, *FRAME).join(
        headers.hint("shuffle_hash"), FRAME
    )
    return with_headers.withColumn("stretch", F.lit(0))


def _join_positions_by_chunk(
    positions: DataFrame, atoms: DataFrame, headers: DataFrame, n_rows: int
) -> DataFrame:
    """Partition positions by frame chunk and join each chunk to a single row that holds its topology.

    Joining on the atom key would trigger another shuffle, so each position looks up its atom in that row instead.
    Spark map lookups are linear scans, so the atoms are split into pages in a two-level map.
    """

    def collect_map(key: str, value: Column | str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    chunk_id = frame_chunk_id(FRAMES_PER_CHUNK)
    page = F.shiftright("atom_id", 8)
    topologies = (
        atoms.repartition(*SYSTEM)
        .groupBy("atom_id", *SYSTEM)
        .agg(F.collect_list(F.struct(*atoms.drop(*SYSTEM).columns)).alias("rows"))
        .groupBy(*SYSTEM, page.alias("page"))
        .agg(collect_map("atom_id", "rows").alias("atoms"))
        .groupBy(*SYSTEM)
        .agg(collect_map("page", "atoms").alias("pages"))
    )
    header = F.struct(*headers.drop(*FRAME).columns)
    chunks = headers.groupBy(*SYSTEM, chunk_id).agg(
        collect_map("frame", header).alias("headers")
    )
    atom_rows = F.try_element_at(F.try_element_at("pages", page), "atom_id")
    return (
        repartition_by_row_count(
            positions.select(*FRAME, "atom_id", *XYZ, chunk_id), n_rows, *CHUNK_KEYS
        )
        .join(with_topologies(chunks, topologies).hint("shuffle_hash"), CHUNK_KEYS)
        .withColumn("header", F.try_element_at("headers", "frame"))
        .filter(F.isnotnull("header"))
        .select(*FRAME, "stretch", *XYZ, "header.*", F.inline(atom_rows))
    )


def _has_rejects() -> Column:
    return (F.col("status") != "sound") | (F.col("n_rejected") > 0)


class Trajectories:
    """The topology, frame header and position tables for a set of systems, validated once on first use."""

    def __init__(
        self,
        atoms: DataFrame,
        frames: DataFrame,
        positions: DataFrame,
        status: DataFrame | None = None,
    ):
        self.atoms = atoms
        self.frames = frames
        self.positions = positions
        self._status = status

    def status(self) -> DataFrame:
        """Return the materialized result of :func:`compute_frame_status`."""
        if self._status is None:
            self._status = materialize(
                compute_frame_status(self.atoms, self.frames, self.positions)
            )
        return self._status

    def sound_frames(self) -> DataFrame:
        """Return the valid frames with their ``time_ps`` and box."""
        return (
            self.status()
            .filter(F.col("status") == "sound")
            .select(*FRAME, "time_ps", *BOX)
        )

    def time_zero_frames(self) -> DataFrame:
        """Return each system's valid frame closest to time zero, breaking ties by lowest frame number."""
        nearest_zero = F.min_by("frame", F.struct(F.abs("time_ps"), "frame")).alias(
            "frame"
        )
        return self.sound_frames().groupBy(*SYSTEM).agg(nearest_zero)

    def narrowed(
        self, system_filter: Callable[[DataFrame], DataFrame]
    ) -> "Trajectories":
        """Apply a system-level filter to all tables, reusing the frame status if it has already been computed."""
        status = None if self._status is None else system_filter(self._status)
        return Trajectories(
            system_filter(self.atoms),
            system_filter(self.frames),
            system_filter(self.positions),
            status,
        )

    def store_selection(self, atoms: DataFrame) -> DataFrame:
        """Materialize an atom selection for :meth:`place`, running the validation that it needs concurrently."""
        materialized, _ = run_concurrently(
            atoms.sparkSession, partial(materialize, atoms), lambda: self._census
        )
        return materialized

    def reduced_to(self, atoms: DataFrame) -> "Trajectories":
        """Materialize only these atoms' positions in valid frames, for reuse by analyses that need no other atoms."""
        selected = (
            self.place(self.store_selection(atoms))
            .select(*PARTITIONED_FRAME, "atom_id", *XYZ)
            .distinct()
        )
        status = self.status().withColumn("is_flooded", F.lit(False))
        return Trajectories(
            self.atoms,
            self.frames,
            materialize(selected.select(*self.positions.columns)),
            status,
        )

    def place(
        self, atoms: DataFrame, selected_frames: DataFrame | None = None
    ) -> DataFrame:
        """Join ``atoms`` to their coordinates, time and box in every valid frame (see :func:`place_atoms`).

        ``selected_frames`` restricts the result to one frame per system. Heavily duplicated frames are
        deduplicated before any other shuffle. The few duplicates from redelivered frames do not justify an
        extra shuffle, so they remain in the result and downstream per-frame steps drop them.
        """
        positions, headers, n_rows = self._in_frames(selected_frames)
        if not fits_broadcast(self._census.n_atoms):
            positions = self._narrowed_to(positions, atoms)
        return place_atoms(positions, atoms, headers, self._census.n_atoms, n_rows)

    def map_frames(
        self,
        atoms: DataFrame,
        kernel: Kernel,
        fields: str,
        selected_frames: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`place`, but return one row per frame with its time, box and the ``kernel`` output for its atoms.

        See :func:`~trajmill.operators.stretches.map_frame_chunks`.
        """
        positions, headers, n_rows = self._in_frames(selected_frames)
        positions = self._narrowed_to(positions, atoms).filter(is_finite(*XYZ))
        n_frames = max(
            FRAMES_PER_CHUNK, POSITIONS_PER_CHUNK // (self._census.most_atoms or 1)
        )
        return map_frame_chunks(
            positions, atoms, headers, kernel, fields, n_frames, n_rows
        )

    def accepted_positions(self) -> DataFrame:
        """Return the valid frames with time, box and their deduplicated valid positions in the ``atoms`` array."""
        frames = self.map_frames(
            self.atoms.select(*ATOM),
            lambda chunk: [chunk.atom_lists()],
            f"atoms {ATOM_LIST_TYPE}",
        )
        return frames.select(*FRAME, "atoms", "time_ps", *BOX)

    def rejected_positions(self) -> DataFrame:
        """Return the distinct rejected positions. ``reason`` is the row's validation error, or else its frame's status."""
        suspect_frames = self.status().filter(_has_rejects()).select(*FRAME, "status")
        if fits_broadcast(self._census.n_suspect):
            suspect_frames = F.broadcast(suspect_frames)
        join_hint = (
            "broadcast" if fits_broadcast(self._census.n_atoms) else "shuffle_hash"
        )
        reason = (
            F.when(F.col("status") == "no_topology", "no_topology")
            .when(F.isnull("mol_id"), "unknown_atom")
            .when(~is_finite(*XYZ), "not_finite")
            .otherwise(F.col("status"))
        )
        return (
            self._without_floods()
            .join(suspect_frames, FRAME)
            .distinct()
            .join(self.atoms.select(*ATOM, "mol_id").hint(join_hint), ATOM, "left")
            .select(*FRAME, "atom_id", *XYZ, reason.alias("reason"))
            .filter(F.col("reason") != "sound")
        )

    def _in_frames(
        self, selected_frames: DataFrame | None
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the positions, valid headers and estimated position count for the selected frames, or for all frames."""
        positions, headers = self._without_floods(), self.sound_frames()
        if selected_frames is None:
            return positions, headers, self._census.n_positions
        frame_keys = selected_frames.select(*FRAME)
        frame_numbers = [
            row.frame
            for row in frame_keys.select("frame")
            .distinct()
            .limit(MAX_LISTED_FRAMES + 1)
            .collect()
        ]
        if len(frame_numbers) <= MAX_LISTED_FRAMES:
            positions = positions.filter(F.col("frame").isin(frame_numbers))
        frame_keys = (
            F.broadcast(frame_keys)
            if fits_broadcast(self._census.n_systems)
            else frame_keys
        )
        positions, headers = (
            table.join(frame_keys, FRAME, "left_semi") for table in (positions, headers)
        )
        return positions, headers, self._census.n_atoms

    def _narrowed_to(self, positions: DataFrame, atoms: DataFrame) -> DataFrame:
        """Prefilter positions to ``atoms`` before the shuffle, as precisely as the broadcast limit allows."""
        if fits_broadcast(self._census.n_words):
            word = word_index("atom_id").alias("word")
            bit = bit_mask("atom_id")
            selection_bitsets = F.broadcast(
                atoms.groupBy(*SYSTEM, word).agg(F.bit_or(bit).alias("wanted"))
            )
            with_bitsets = positions.select("*", word).join(
                selection_bitsets, [*SYSTEM, "word"]
            )
            return with_bitsets.filter(F.col("wanted").bitwiseAND(bit) != 0).drop(
                "word", "wanted"
            )
        # Molecules of one type have contiguous atom IDs, so a range filter excludes most solvent, or else most protein.
        bounds = [
            F.min("atom_id").alias("first_atom"),
            F.max("atom_id").alias("last_atom"),
        ]
        atom_id = F.col("atom_id")
        if fits_broadcast(self._census.n_systems):
            with_bounds = positions.join(
                F.broadcast(atoms.groupBy(*SYSTEM).agg(*bounds)), SYSTEM
            )
            is_in_range = atom_id.between(F.col("first_atom"), F.col("last_atom"))
            return with_bounds.filter(is_in_range).drop("first_atom", "last_atom")
        return positions.filter(atom_id.between(*atoms.agg(*bounds).first()))

    def _without_floods(self) -> DataFrame:
        """Deduplicate the positions of heavily duplicated frames, without shuffling other frames where possible."""
        if not self._census.n_flooded:
            return self.positions
        if not fits_broadcast(self._census.n_flooded):
            return self.positions.distinct()
        duplicated_frames = F.broadcast(
            self.status().filter("is_flooded").select(*FRAME)
        )
        deduplicated = self.positions.join(
            duplicated_frames, FRAME, "left_semi"
        ).distinct()
        return self.positions.join(duplicated_frames, FRAME, "left_anti").union(
            deduplicated
        )

    @cached_property
    def _census(self) -> Row:
        """Topology and frame counts used to choose the join strategy and partitioning for positions."""
        word_counts = self.atoms.groupBy(*SYSTEM, word_index("atom_id")).count()
        system_sizes = word_counts.groupBy(*SYSTEM).agg(
            F.sum("count").alias("size"), F.count("*").alias("words")
        )
        counts = {
            "n_systems": F.count("size"),
            "n_atoms": F.sum("size"),
            "most_atoms": F.max("size"),
            "n_words": F.sum("words"),
            "n_positions": F.sum("n_good"),
            "n_flooded": F.count_if("is_flooded"),
            "n_suspect": F.count_if(_has_rejects()),
        }
        combined = system_sizes.unionByName(self.status(), allowMissingColumns=True)
        return combined.agg(
            *[F.zeroifnull(count).alias(name) for name, count in counts.items()]
        ).first()
