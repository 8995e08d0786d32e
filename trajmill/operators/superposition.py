"""Remove global translation and rotation by fitting each frame's backbone onto a reference structure."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.geometry import vector_to_columns, vector
from trajmill.keys import ATOM, FRAME, PARTITIONED_FRAME, SYSTEM, XYZ
from trajmill.operators.periodic import make_chunk_whole, make_whole
from trajmill.operators.selections import select_whole_molecules, with_fit_groups
from trajmill.operators.stretches import ATOM_LIST_TYPE, Stretch
from trajmill.operators.trajectories import Trajectories
from trajmill.scratch import materialize
from trajmill.skew import skew_join

MIN_FIT_ATOMS = 3
REF_XYZ = [f"ref_{axis}" for axis in XYZ]

_SUMS_SCHEMA = "sums array<struct<atom_id: bigint, n_frames: bigint, x: double, y: double, z: double, squares: double>>"


class Fit(NamedTuple):
    """The results of :func:`build_reference_structures` and :func:`fit_frames`; both tables have ``is_indexed``.

    One frame per chunk holds that chunk's partial aggregates in ``sums``: for each complex atom, the frame count,
    the sum of its offsets from the reference, and the sum of their squared lengths.
    """

    reference: DataFrame
    frames: DataFrame

    @classmethod
    def of(
        cls, trajectories: Trajectories, reference: DataFrame, **options: bool
    ) -> "Fit":
        """Fit all valid frames onto the reference, passing ``options`` to :func:`fit_frames`."""
        return cls(
            reference,
            fit_frames(
                trajectories,
                reference,
                Measure(_SUMS_SCHEMA, [], _compute_chunk_sums),
                **options,
            ),
        )


class Motion(NamedTuple):
    """The rigid transform for each frame of a chunk that best superposes its fit atoms onto the reference."""

    centre: np.ndarray
    rotation: np.ndarray
    ref_centre: np.ndarray

    @classmethod
    def between(cls, coords: np.ndarray, ref_coords: np.ndarray) -> "Motion":
        """Compute the transforms from ``coords``, indexed by frame, atom and axis, onto ``ref_coords``."""
        centre = coords.mean(axis=1, keepdims=True)
        ref_centre = ref_coords.mean(axis=0)
        return cls(
            centre,
            _kabsch_rotations((ref_coords - ref_centre).T @ (coords - centre)),
            ref_centre,
        )

    def moved(self, coords: np.ndarray) -> np.ndarray:
        """Apply each frame's transform to that frame's coordinates."""
        return (coords - self.centre) @ self.rotation.mT + self.ref_centre


class Measure(NamedTuple):
    """Extra DDL ``fields`` for :func:`fit_frames`, computed from the whole, unfitted complex and reference ``columns``."""

    fields: str
    columns: list[str]
    compute: Callable[[Stretch, Motion], Sequence[np.ndarray | pa.Array]]


def build_reference_structures(
    trajectories: Trajectories,
    setup_files: DataFrame,
    protein_names: Sequence[str] | None = None,
) -> DataFrame:
    """Materialize each system's structure in the valid frame closest to time zero.

    Contains the topology columns and coordinates of every molecule with an atom in the complex, made whole, plus:

    - the flags from :func:`~trajmill.operators.selections.with_fit_groups`, which also documents ``protein_names``;
    - ``is_fit``: true for the complex's backbone atoms, on which frames are fitted, and ``n_fit``: their count;
    - ``in_fit_molecule``: true for all atoms of a molecule that contains a fit atom.
    """
    flagged_atoms = with_fit_groups(
        trajectories.atoms.drop("roles"), setup_files, protein_names
    )
    is_fit = F.col("in_complex") & F.col("in_backbone")
    flagged_atoms = flagged_atoms.withColumn(
        "in_fit_molecule", F.bool_or(is_fit).over(Window.partitionBy(*SYSTEM, "mol_id"))
    )
    atoms = trajectories.store_selection(
        select_whole_molecules(flagged_atoms, F.col("in_complex"))
    )
    return materialize(
        make_whole(trajectories.place(atoms, trajectories.time_zero_frames()))
        .withColumn("is_fit", is_fit)
        .withColumn(
            "n_fit", F.count_if("is_fit").over(Window.partitionBy(*PARTITIONED_FRAME))
        )
    )


def fit_frames(
    trajectories: Trajectories,
    reference: DataFrame,
    *measures: Measure,
    chosen_frames: DataFrame | None = None,
    backbone_only: bool = False,
    coordinates: bool = True,
) -> DataFrame:
    """Superpose all valid frames, or only ``chosen_frames``, onto the reference and return one row per frame.

    The ``offsets`` array holds x, y and z of each fit atom relative to the reference. The ``complex`` array holds
    atom ids and fitted coordinates, and is omitted with ``backbone_only``. The ``measures`` add further columns.
    Spark cannot prune columns returned from Python, so callers that read neither array should disable ``coordinates``.
    """
    if backbone_only and not measures:
        # Keep the side chains, since making a molecule whole requires all its atoms.
        reference = reference.filter("in_fit_molecule")
    measure_columns = [name for measure in measures for name in measure.columns]
    ref_atoms = (
        reference.filter(F.col("n_fit") >= MIN_FIT_ATOMS)
        .withColumnsRenamed(dict(zip(XYZ, REF_XYZ)))
        .select(
            *dict.fromkeys(
                [
                    *ATOM,
                    "mol_id",
                    "in_complex",
                    "is_fit",
                    "is_indexed",
                    *REF_XYZ,
                    *measure_columns,
                ]
            )
        )
    )

    def fit_chunk(chunk: Stretch) -> list[np.ndarray | pa.Array]:
        whole = make_chunk_whole(chunk).only(chunk.flag("in_complex"))
        n_frames = len(chunk.frames)
        is_fit = whole.flag("is_fit")
        backbone = whole.places.compress(is_fit, axis=1)
        ref_backbone = whole.vectors("ref_")[is_fit]
        motion = Motion.between(backbone, ref_backbone)
        columns = [np.full(n_frames, whole.flag("is_indexed")[0])]
        if coordinates:
            offsets = (motion.moved(backbone) - ref_backbone).ravel()
            columns.append(
                pa.ListArray.from_arrays(
                    np.arange(n_frames + 1) * ref_backbone.size, offsets
                )
            )
        if coordinates and not backbone_only:
            columns.append(
                whole._replace(places=motion.moved(whole.places)).atom_lists()
            )
        return columns + [
            column for measure in measures for column in measure.compute(whole, motion)
        ]

    array_fields = [
        "offsets array<double>",
        *([] if backbone_only else [f"complex {ATOM_LIST_TYPE}"]),
    ]
    fields = [
        "is_indexed boolean",
        *(array_fields if coordinates else []),
        *[measure.fields for measure in measures],
    ]
    return trajectories.map_frames(
        ref_atoms, fit_chunk, ", ".join(fields), chosen_frames
    )


def explode_fitted_positions(frames: DataFrame, *frame_columns: str) -> DataFrame:
    """Explode the output of :func:`fit_frames` into one row per frame and complex atom, with fitted coordinates."""
    return frames.select(*FRAME, *frame_columns, F.inline("complex"))


def share_anchor_reference(reference: DataFrame) -> DataFrame:
    """Use the reference of a target's first hit (``anchor_hit``) for all comparable systems of that target.

    Systems whose fit atoms differ from the anchor's cannot share its coordinate system and are dropped.
    """
    fittable = reference.filter(F.col("n_fit") >= MIN_FIT_ATOMS)
    anchors = fittable.groupBy("target").agg(F.min("hit").alias("hit"))
    anchor_atoms = (
        fittable.filter("is_fit")
        .join(anchors, SYSTEM)
        .select("target", "atom_id", F.struct("hit", "n_fit", *XYZ).alias("anchor"))
    )
    system_window = Window.partitionBy(*SYSTEM)
    is_shared = F.col("is_fit") & (F.col("anchor.n_fit") == F.col("n_fit"))
    return materialize(
        skew_join(fittable, anchor_atoms, ["target", "atom_id"], ["hit"], "left")
        .withColumns(
            {
                "n_shared": F.count_if(is_shared).over(system_window),
                "anchor_hit": F.min("anchor.hit").over(system_window),
            }
        )
        .filter(F.col("n_shared") == F.col("n_fit"))
        .withColumns(vector_to_columns(vector("anchor.")))
        .drop("anchor", "n_shared")
    )


def _compute_chunk_sums(whole: Stretch, motion: Motion) -> list[pa.Array]:
    offsets = motion.moved(whole.places) - whole.vectors("ref_")
    n_frames, n_atoms, _ = offsets.shape
    atom_ids = whole.atoms["atom_id"].to_numpy()
    sum_of_squares = np.square(offsets).sum(axis=0).sum(axis=1)
    columns = [
        atom_ids,
        np.full(n_atoms, n_frames),
        *offsets.sum(axis=0).T.copy(),
        sum_of_squares,
    ]
    sums = pa.StructArray.from_arrays(columns, ["atom_id", "n_frames", *XYZ, "squares"])
    return [
        pa.ListArray.from_arrays(np.minimum(np.arange(n_frames + 1), 1) * n_atoms, sums)
    ]


def _kabsch_rotations(covariances: np.ndarray) -> np.ndarray:
    """Return the proper rotation for each 3 x 3 covariance of reference and frame (Kabsch, Acta Cryst. A32, 1976)."""
    # Extreme box values can overflow the products. Zero the non-finite values so one bad frame cannot fail the batch.
    u, _, vh = np.linalg.svd(np.nan_to_num(covariances, posinf=0.0, neginf=0.0))
    u[:, :, 2] *= np.sign(np.linalg.det(u @ vh))[:, None]
    return u @ vh
