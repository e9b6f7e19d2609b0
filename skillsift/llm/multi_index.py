"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each with its own k-means codebook. A cell is a pair of
centroids, so two small codebooks define a fine grid. A vector's squared distance to a cell is the
sum of the squared distances of its subvectors.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_VECTORS_PER_CELL = 16
_SAMPLES_PER_CENTROID = 8
_LLOYD_STEPS = 12
_CALIBRATION_QUERIES = 2048
_ROWS_PER_STEP = 256


@dataclass(frozen=True)
class MultiIndex:
    """A two-codebook index that probes cells within ``slack`` of the minimum squared distance."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, min_cosine: float, target_recall: float
    ) -> "MultiIndex":
        """Fit codebooks sized for ``n_vectors`` on a sample and tune slack to ``target_recall``."""
        rng = np.random.default_rng(0)
        target_centroids = math.isqrt(n_vectors // _VECTORS_PER_CELL)
        n_centroids = max(
            1, min(target_centroids, len(sample) // _SAMPLES_PER_CENTROID)
        )
        index = cls(
            tuple(
                _k_means(subvectors, n_centroids, rng)
                for subvectors in _split_subvectors(sample)
            )
        )
        pair_sets = (
            _find_neighbour_pairs(sample, min_cosine),
            _generate_borderline_pairs(sample, min_cosine),
        )
        required_slacks = [
            index._excess(*pairs) for pairs in pair_sets if len(pairs[0])
        ]
        slack = max(
            np.quantile(excess, target_recall, method="higher")
            for excess in required_slacks
        )
        return replace(index, slack=float(slack))

    def visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, cell) pairs to probe, using a vectorised multi-sequence traversal.

        Cells are ordered nearest first, so the first ``len(vectors)`` pairs give each vector's
        assigned cell. Both codebooks are sorted by distance, and each centroid of the first keeps a
        cursor into the second. Each step takes the nearest frontier cell and advances its cursor.
        """
        distances = self._distances(vectors)
        first_order, second_order = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        first_dists, second_dists = (np.sort(dists, axis=1) for dists in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        max_dists = first_dists[:, 0] + second_dists[:, 0] + self.slack
        cursors = np.zeros(first_dists.shape, np.int64)
        rows = np.arange(len(vectors))
        probes = []
        while len(rows):
            width = len(probes) + 1
            frontier = (
                first_dists[rows, :width]
                + second_dists[rows[:, None], cursors[rows, :width]]
            )
            is_active = frontier.min(axis=1) <= max_dists[rows]
            rows = rows[is_active]
            first_rank = frontier.argmin(axis=1)[is_active]
            codes = (
                first_order[rows, first_rank],
                second_order[rows, cursors[rows, first_rank]],
            )
            probes.append((rows, codes[0] * first_dists.shape[1] + codes[1]))
            cursors[rows, first_rank] += 1
        return tuple(np.concatenate(column) for column in zip(*probes))

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]

    def _excess(self, vectors: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the minimum slack each vector needs to probe its neighbour's cell."""
        dist_pairs = zip(self._distances(vectors), self._distances(neighbours))
        rows = range(len(vectors))
        return sum(
            dists[rows, neighbour_dists.argmin(axis=1)] - dists.min(axis=1)
            for dists, neighbour_dists in dist_pairs
        )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, -(-len(rows) // _ROWS_PER_STEP))


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    for _ in range(_LLOYD_STEPS):
        chunk_labels = [
            _distances(chunk, centroids).argmin(axis=1) for chunk in _chunk_rows(points)
        ]
        labels = np.concatenate(chunk_labels)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=n_centroids)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _find_neighbour_pairs(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with its least similar true match in the sample, using brute-force search."""
    queries, neighbours = [], []
    for rows in _chunk_rows(np.arange(min(len(sample), _CALIBRATION_QUERIES))):
        cosines = sample[rows] @ sample.T
        cosines[np.arange(len(rows)), rows] = np.inf
        cosines[cosines < min_cosine] = np.inf
        has_neighbour = np.isfinite(cosines.min(axis=1))
        queries.append(rows[has_neighbour])
        neighbours.append(cosines.argmin(axis=1)[has_neighbour])
    return sample[np.concatenate(queries)], sample[np.concatenate(neighbours)]


def _generate_borderline_pairs(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic pairs at exactly ``min_cosine``, a worst case that samples rarely contain.

    Each query is rotated towards another sample vector, a direction in which the data really vary.
    """
    rng = np.random.default_rng(1)
    queries, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_QUERIES))]
    directions = targets + rng.normal(scale=1e-6, size=targets.shape)
    directions = normalise_rows(
        directions - (directions * queries).sum(axis=1, keepdims=True) * queries
    )
    return queries, min_cosine * queries + math.sqrt(1 - min_cosine**2) * directions
