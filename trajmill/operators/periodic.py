"""Periodic boundary corrections for coordinates that the simulation wraps into the box atom by atom."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.keys import BOX, PARTITIONED_FRAME, XYZ
from trajmill.operators.stretches import Stretch


def make_whole(positions: DataFrame) -> DataFrame:
    """Shift atoms by multiples of the box length so that each molecule is whole and its centre is inside the box.

    Each atom moves to the periodic image nearest the molecule's previous atom, so even a molecule longer than
    half the box stays whole. ``positions`` must include ``mol_id``; duplicate rows for an atom are dropped. All
    three steps share one sort.
    """
    atom_window = Window.partitionBy(*PARTITIONED_FRAME, "mol_id").orderBy("atom_id")
    running_window = atom_window.rowsBetween(Window.unboundedPreceding, 0)
    molecule_window = atom_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    axes = [
        (axis, F.col(axis), F.col(box_length)) for axis, box_length in zip(XYZ, BOX)
    ]

    jumps = {
        f"jump_{axis}": F.coalesce(
            F.floor((coord - F.lag(coord).over(atom_window)) / box_length + 0.5),
            F.lit(0.0),
        )
        for axis, coord, box_length in axes
    }
    unwrapped = {
        axis: coord - box_length * F.sum(f"jump_{axis}").over(running_window)
        for axis, coord, box_length in axes
    }
    rewrapped = {
        axis: coord
        - box_length * F.floor(F.avg(coord).over(molecule_window) / box_length)
        for axis, coord, box_length in axes
    }
    return (
        positions.withColumns(
            jumps
            | {
                "is_copy": F.lag("atom_id")
                .over(atom_window)
                .eqNullSafe(F.col("atom_id"))
            }
        )
        .filter(~F.col("is_copy"))
        .withColumns(unwrapped)
        .drop(*jumps, "is_copy")
        .withColumns(rewrapped)
    )


def make_chunk_whole(chunk: Stretch) -> Stretch:
    """Apply the :func:`make_whole` correction to a chunk of frames stored as NumPy arrays."""
    # Put the atom axis first so that NumPy vectorizes over all frames rather than three coordinates at a time.
    coords = chunk.places.swapaxes(0, 1).copy()
    box = chunk.box[:, 0]
    for atom_indices in chunk.molecules():
        molecule_coords = coords[atom_indices.T]
        molecule_coords[1:] -= box * np.floor(
            np.diff(molecule_coords, axis=0) / box + 0.5
        ).cumsum(axis=0)
        coords[atom_indices.T] = molecule_coords - box * np.floor(
            molecule_coords.mean(axis=0) / box
        )
    return chunk._replace(places=coords.swapaxes(0, 1))


def compute_molecule_centres(chunk: Stretch) -> np.ndarray:
    """Return the centroid of each atom's molecule in each frame."""
    centres = np.empty_like(chunk.places)
    for atom_indices in chunk.molecules():
        centres[:, atom_indices] = chunk.places.take(atom_indices, axis=1).mean(
            axis=2, keepdims=True
        )
    return centres


def centre_on_protein(chunk: Stretch) -> Stretch:
    """Centre the atoms flagged ``is_protein`` in the box in each frame. Molecules must already be whole.

    Protein chains move to their periodic images nearest the first chain, all atoms are translated by the same
    offset, and the other molecules are wrapped back into the box. No rotation is applied.
    """
    box = chunk.box
    centres = compute_molecule_centres(chunk)
    is_protein = chunk.flag("is_protein")
    molecule_idx = np.unique_inverse(chunk.atoms["mol_id"].to_numpy()).inverse_indices
    in_protein_chain = np.isin(molecule_idx, molecule_idx[is_protein])[:, None]
    anchor = centres[:, [is_protein.argmax()]]
    reimaged = chunk.places - np.where(
        in_protein_chain, box * np.floor((centres - anchor) / box + 0.5), 0.0
    )
    shift = box / 2 - reimaged.compress(is_protein, axis=1).mean(axis=1, keepdims=True)
    return chunk._replace(
        places=reimaged
        + shift
        - np.where(in_protein_chain, 0.0, box * np.floor((centres + shift) / box))
    )


def shift_to_nearest_images(
    chunk: Stretch, box: np.ndarray, anchor: np.ndarray
) -> np.ndarray:
    """Return the coordinates shifted by multiples of ``box`` so that each molecule's centroid is nearest ``anchor``."""
    return chunk.places - box * np.rint(
        (compute_molecule_centres(chunk) - anchor) / box
    )
