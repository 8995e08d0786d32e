"""Solvent-accessible surface area (SASA), computed by sampling points on each atom's sphere (Shrake and Rupley, 1973)."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions import chemistry
from trajmill.functions.numeric import is_finite, ps_to_ns
from trajmill.keys import ATOM, FRAME, SYSTEM
from trajmill.operators.stretches import Stretch
from trajmill.operators.trajectories import Trajectories

# Van der Waals radii in nm, keyed by the first letter of the atom name, then the fallback and water probe radii.
RADII = {"H": 0.12, "N": 0.155, "O": 0.152, "S": 0.18, "P": 0.18}
DEFAULT_RADIUS = 0.17
PROBE_RADIUS = 0.14

# Must be a multiple of 64, because each sphere's occluded points are stored as a bitmask of 64-bit words.
SPHERE_POINTS = 768
PATCH_ATOMS = 64
# Number of sphere pairs tested per batch, sized so that the buffer fits in the CPU cache.
BUFFER_PAIRS = 128

AREA_COLUMNS = ["protein_area", "ligand_area", "buried_area"]


def compute_surface_areas(
    trajectories: Trajectories,
    ligand_name: str,
    protein_names: Sequence[str] = chemistry.AMINO_ACIDS,
) -> DataFrame:
    """Compute the ``AREA_COLUMNS`` in square nm for each valid frame of the systems that contain a protein.

    These are the SASA of the isolated protein, the SASA of the isolated ligand, and the area buried between them.
    Massless sites, such as ring centres, are excluded. Overlaps use the minimum-image convention.
    """
    is_protein = chemistry.is_protein(protein_names)
    is_ligand = chemistry.is_ligand(ligand_name)
    radius_cases = [
        F.when(F.col("atom_name").startswith(letter), radius)
        for letter, radius in RADII.items()
    ]
    radius = F.coalesce(*radius_cases, F.lit(DEFAULT_RADIUS)) + PROBE_RADIUS
    spheres = (
        trajectories.atoms.filter(
            is_finite("mass") & (F.col("mass") > 0) & (is_protein | is_ligand)
        )
        .withColumn(
            "has_protein", F.bool_or(is_protein).over(Window.partitionBy(*SYSTEM))
        )
        .filter("has_protein")
        .select(*ATOM, is_ligand.alias("on_ligand"), radius.alias("radius"))
    )
    fields = ", ".join(f"{name} double" for name in AREA_COLUMNS)
    frames = trajectories.map_frames(
        trajectories.store_selection(spheres), _compute_chunk_areas, fields
    )
    return frames.select(*FRAME, ps_to_ns().alias("time_ns"), *AREA_COLUMNS)


def _compute_chunk_areas(stretch: Stretch) -> np.ndarray:
    radii = stretch.atoms["radius"].to_numpy()
    is_ligand = stretch.flag("on_ligand")
    point_area = 4 * np.pi * radii**2 / SPHERE_POINTS
    points = np.vstack(
        [_fibonacci_sphere_points(), np.full(SPHERE_POINTS, -1, np.float32)]
    )
    buffer = np.empty((BUFFER_PAIRS, SPHERE_POINTS), np.float32)
    areas = np.empty((len(AREA_COLUMNS), len(stretch.frames)))
    for frame, (coords, box) in enumerate(zip(stretch.places, stretch.box)):
        # Per-atom bitmasks of the points occluded by the atom's own group (0) and by its binding partner (1).
        occluded = np.zeros((2, len(radii), SPHERE_POINTS // 64), np.uint64)
        for atom, neighbour, offsets, dist_sq in _find_overlapping_pairs(
            (coords % box).T.copy(), radii, is_ligand, box.T
        ):
            threshold = (dist_sq + radii[atom] ** 2 - radii[neighbour] ** 2) / (
                2 * radii[atom]
            )
            # Tie-break for coincident spheres of equal radius: the lowest index occludes the others.
            threshold[(dist_sq == 0) & (threshold == 0) & (neighbour < atom)] = -1
            mask_rows = atom + len(radii) * (is_ligand[atom] != is_ligand[neighbour])
            group_starts = np.flatnonzero(
                np.concatenate([[True], mask_rows[1:] != mask_rows[:-1]])
            )
            pair_masks = _half_space_bitmasks(
                np.vstack([offsets, threshold], dtype=np.float32).T.copy(),
                points,
                buffer,
            )
            occluded.reshape(2 * len(radii), -1)[mask_rows[group_starts]] = (
                np.bitwise_or.reduceat(pair_masks, group_starts)
            )
        exposed = point_area * np.bitwise_count(~occluded[0]).sum(axis=1)
        buried = point_area @ np.bitwise_count(~occluded[0] & occluded[1]).sum(axis=1)
        areas[:, frame] = exposed[~is_ligand].sum(), exposed[is_ligand].sum(), buried
    return areas


def _half_space_bitmasks(
    planes: np.ndarray, points: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Return a bitmask per plane of the points on its positive side. Both inputs use homogeneous coordinates."""
    batches = (
        planes[start : start + len(buffer)]
        for start in range(0, len(planes), len(buffer))
    )
    bits = [
        np.packbits(np.matmul(batch, points, out=buffer[: len(batch)]) > 0)
        for batch in batches
    ]
    return np.concatenate(bits).view(np.uint64).reshape(len(planes), -1)


def _find_overlapping_pairs(
    coords: np.ndarray, radii: np.ndarray, is_ligand: np.ndarray, box: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield atom indices, neighbour indices, offset vectors and squared distances for each patch of nearby atoms.

    Offsets have one row per axis. Pairs are grouped by atom, then by whether the neighbour belongs to the ligand.
    """

    def apply_minimum_image(offsets: np.ndarray) -> np.ndarray:
        shifts = offsets / box
        np.rint(shifts, out=shifts)
        shifts *= box
        return np.subtract(offsets, shifts, out=offsets)

    cutoff = 2 * radii.max()
    group_order = np.argsort(is_ligand, kind="stable")
    spatial_order = np.lexsort([coords[0], *np.floor(coords[1:] / (2 * cutoff))])
    for start in range(0, len(spatial_order), PATCH_ATOMS):
        patch = spatial_order[start : start + PATCH_ATOMS]
        patch_coords = coords.take(patch, axis=1)
        low = patch_coords.min(axis=1, keepdims=True)
        high = patch_coords.max(axis=1, keepdims=True)
        is_near = (
            np.abs(apply_minimum_image(coords - (low + high) / 2))
            <= (high - low) / 2 + cutoff
        ).all(axis=0)
        candidates = group_order[is_near[group_order]]
        offsets = apply_minimum_image(
            (
                coords.take(candidates, axis=1)[:, None] - patch_coords[:, :, None]
            ).reshape(3, -1)
        )
        dist_sq = np.einsum("ij,ij->j", offsets, offsets)
        overlap = dist_sq.reshape(len(patch), -1) < np.square(
            radii[candidates] + radii[patch, None]
        )
        if len(pairs := np.flatnonzero(overlap & (candidates != patch[:, None]))):
            rows = pairs // len(candidates)
            yield patch[rows], candidates[pairs - rows * len(candidates)], offsets.take(
                pairs, axis=1
            ), dist_sq[pairs]


def _fibonacci_sphere_points() -> np.ndarray:
    """Return unit vectors along a Fibonacci spiral, one per column."""
    indices = np.arange(SPHERE_POINTS)
    height = 1 - (2 * indices + 1) / SPHERE_POINTS
    azimuth = np.pi * (3 - np.sqrt(5)) * indices
    ring_radius = np.sqrt(1 - height**2)
    return np.array(
        [ring_radius * np.cos(azimuth), ring_radius * np.sin(azimuth), height],
        np.float32,
    )
