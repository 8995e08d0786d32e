"""Brute-force, per-system reference implementations of the queries that cannot be expressed in SQL.

They build on the SQL results of upstream steps and, where possible, use different algorithms from the library.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from trajmill.functions.chemistry import AMINO_ACIDS


def fit_rigid_transform(moving: np.ndarray, fixed: np.ndarray):
    """Return a function that applies the least-squares rigid transform from ``moving`` to ``fixed`` (quaternion method)."""
    p = moving - moving.mean(0)
    q = fixed - fixed.mean(0)
    terms = np.zeros((len(p), 4, 4))
    terms[:, 0, 1:], terms[:, 1:, 0], terms[:, 1:, 1:] = (
        q - p,
        p - q,
        np.cross((p + q)[:, None], np.eye(3)),
    )
    w, *v = np.linalg.eigh(np.einsum("nki,nkj->ij", terms, terms)).eigenvectors[:, 0]

    def transform(points: np.ndarray) -> np.ndarray:
        centred = points - moving.mean(0)
        return (
            centred
            + 2 * np.cross(v, np.cross(v, centred) + w * centred)
            + fixed.mean(0)
        )

    return transform


def compute_principal_axes(samples: np.ndarray):
    """Return the top two eigenvalues, their sign-normalised axes and the total variance, using SVD.

    Return None if there are fewer than three frames or the variance is negligible.
    """
    centred = samples - samples.mean(0)
    trace = np.square(centred).sum() / len(samples)
    if len(samples) < 3 or trace <= 1e-12:
        return None
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    return (
        singular_values[:2] ** 2 / len(samples),
        np.array([a * np.sign(a[np.abs(a).argmax()]) for a in axes[:2]]),
        trace,
    )


def bin_points(points: np.ndarray):
    """Return each point's bin indices, the 32x32 histogram, and a function mapping bin indices to the bin centre."""
    low, span = points.min(0), np.ptp(points, axis=0)
    bins = np.minimum(31, np.floor(32 * (points - low) / span + 1e-9)).astype(int)
    counts = np.zeros((32, 32), int)
    np.add.at(counts, tuple(bins.T), 1)
    return bins, counts, lambda indices: low + (np.array(indices) + 0.5) * span / 32


def resolve_index_groups(groups: dict[int, set], atoms: pd.DataFrame) -> dict[int, set]:
    """Return the index groups, deriving any missing default groups from the topology."""
    protein = atoms[atoms["resname"].isin(AMINO_ACIDS)]
    names_by_group = {1: protein["atom_name"], 3: ["CA"], 4: ["N", "CA", "C"]}
    groups = {
        n: set(protein["atom_id"][protein["atom_name"].isin(names)])
        for n, names in names_by_group.items()
    } | groups
    return {20: groups[1] | groups[3] | groups[4]} | groups


@dataclass
class ReferenceTrajectory:
    """The trajectory of one system that can be superposed. ``whole`` has shape (frames, complex atoms, 3)."""

    system: tuple[str, str]
    atoms: pd.DataFrame
    frames: pd.DataFrame
    groups: dict[int, set]
    whole: np.ndarray
    reference: int

    def member(self, group_no: int) -> np.ndarray:
        return self.atoms["atom_id"].isin(self.groups.get(group_no, ())).to_numpy()

    def fit_to(self, fixed: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        fit_mask = self.member(4)
        return np.array(
            [
                fit_rigid_transform(frame[fit_mask], fixed)(coords)
                for frame, coords in zip(self.whole, coordinates)
            ]
        )

    @cached_property
    def reference_backbone(self) -> np.ndarray:
        return self.whole[self.reference, self.member(4)]

    @cached_property
    def fitted(self) -> np.ndarray:
        return self.fit_to(self.reference_backbone, self.whole)

    @cached_property
    def samples(self) -> np.ndarray:
        return self.fitted[:, self.member(4)].reshape(len(self.frames), -1)

    @cached_property
    def fluctuation(self) -> np.ndarray:
        return np.sqrt(self.fitted.var(0).sum(1))

    @cached_property
    def points(self) -> np.ndarray | None:
        pca = compute_principal_axes(self.samples)
        return pca and (self.samples - self.samples.mean(0)) @ pca[1].T
