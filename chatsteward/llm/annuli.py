"""Geometry for a pivot-distance index: pivots, their annuli, and inner product upper bounds per annulus.

Pivots and vectors both have integer coordinates, so inner products are exact. Distances and annulus rankings
are therefore deterministic across tasks and machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chatsteward.llm.batches import chunk_slices

# Maximum number of elements in an intermediate matrix.
MAX_MATRIX_CELLS = 1 << 21
_LLOYD_ITERATIONS = 6
# Relative margin added to upper bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of rows. Uses the much faster float64 where it is exact (below 2 ** 53)."""
    max_product = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = np.float64 if max_product < 1 << 53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.int64)


def _pairwise_distances(
    vectors: np.ndarray, points: np.ndarray, products: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        squared_norms(vectors)[:, None] - 2 * products + squared_norms(points)
    )


def _find_nearest(
    vectors: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nearest_indices = np.zeros(len(vectors), np.int64)
    min_distances = np.zeros(len(vectors))
    for rows in chunk_slices(len(vectors), MAX_MATRIX_CELLS // len(points)):
        distances = _pairwise_distances(
            vectors[rows], points, inner_products(vectors[rows], points)
        )
        nearest_indices[rows], min_distances[rows] = distances.argmin(
            axis=1
        ), distances.min(axis=1)
    return nearest_indices, min_distances


@dataclass(frozen=True)
class Pivots:
    """Pivot points and, for each pivot, the boundary radii between its annuli in ascending order."""

    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_pivots: int, annuli_per_pivot: int) -> Pivots:
        """Fit pivots by k-means with farthest-first initialization, then bin `sample` into equal-frequency annuli."""
        points = sample[:1]
        min_distances = _find_nearest(sample, points)[1]
        while len(points) < n_pivots and min_distances.any():
            points = np.vstack([points, sample[min_distances.argmax()]])
            min_distances = np.minimum(
                min_distances, _find_nearest(sample, points[-1:])[1]
            )
        for _ in range(_LLOYD_ITERATIONS):
            labels = _find_nearest(sample, points)[0]
            points = (
                np.array(
                    [
                        sample[labels == label].mean(axis=0)
                        for label in np.unique(labels)
                    ]
                )
                .round()
                .astype(np.int64)
            )
        labels, distances = _find_nearest(sample, points)
        used_labels = np.unique(labels)
        quantiles = np.arange(1, annuli_per_pivot) / annuli_per_pivot
        return cls(
            points[used_labels],
            np.array(
                [
                    np.quantile(distances[labels == label], quantiles)
                    for label in used_labels
                ]
            ),
        )

    def keys(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's nearest `pivot`, `distance` to it, and `annulus` ID (ordered by pivot, then distance)."""
        pivot, distance = _find_nearest(vectors, self.points)
        annulus = pivot * (self.radii.shape[1] + 1) + (
            distance[:, None] > self.radii[pivot]
        ).sum(axis=1)
        return {"annulus": annulus, "pivot": pivot, "distance": distance}


@dataclass(frozen=True)
class Annuli:
    """Statistics per non-empty annulus: its pivot, min and max distance to that pivot, and max vector norm."""

    points: np.ndarray
    numbers: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ranked(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's annulus IDs in best-first order, with their inner product upper bounds.

        For x in an annulus around p, dot(q, x) = dot(q, p) + dot(q, x - p) <= dot(q, p) + |q| * outer.
        By the triangle inequality, |q - x| is at least the gap between |q - p| and the annulus, which also
        bounds 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2.
        """
        products = inner_products(queries, self.points)
        query_norms = np.sqrt(squared_norms(queries))[:, None]
        distances = _pairwise_distances(queries, self.points, products)[:, self.pivot]
        radius_bounds = products[:, self.pivot] + query_norms * self.outer
        gap = np.maximum(np.maximum(distances - self.outer, self.inner - distances), 0)
        gap_bounds = (query_norms**2 + self.longest**2 - gap**2) / 2
        upper_bounds = np.minimum(
            np.minimum(radius_bounds, gap_bounds), query_norms * self.longest
        )
        upper_bounds += _TOLERANCE * (query_norms + distances + self.outer) ** 2
        order = np.argsort(-radius_bounds, axis=1, kind="stable")
        return self.numbers[order], np.take_along_axis(upper_bounds, order, axis=1)
