"""Product quantization of unit vectors (IVF-PQ): inverted lists and per-subspace residual codes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from siftline.llm.vectors import normalize_rows

SUBSPACE_WIDTH = 4
CODES_PER_SUBSPACE = 64
CALIBRATION_PAIRS = 4000

_KMEANS_ITERATIONS = 8
_DISTANCES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class ProbeSettings:
    """Which inverted lists to probe: the ``count`` nearest, plus all within ``slack`` of the nearest.

    Slack is measured in half squared distance. It handles dense clusters of similar vectors, which
    span more lists as they grow, all at roughly the same distance.
    """

    count: int
    slack: float = 0.0


@dataclass(frozen=True)
class Quantizer:
    """The inverted list centroids and one codebook per residual subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, rng: np.random.Generator
    ) -> "Quantizer":
        """Train on unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``."""
        centroids = _fit_kmeans(sample, num_lists, rng)
        subsample = rng.permutation(sample)[: 100 * CODES_PER_SUBSPACE]
        residuals = (
            subsample
            - centroids[_find_nearest_centroids(subsample, centroids, 1)[:, 0]]
        )
        codebooks = [
            _fit_kmeans(subvectors, CODES_PER_SUBSPACE, rng)
            for subvectors in _split_subspaces(residuals)
        ]
        return cls(centroids, np.stack(codebooks))

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's nearest inverted lists, starting with its assigned list."""
        return _find_nearest_centroids(vectors, self.centres, count)

    def probed_lists(
        self, vectors: np.ndarray, probes: ProbeSettings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened list ids to probe, nearest first, and the count for each vector."""
        probed_ids = [np.empty(0, np.int32)]
        sizes = [np.empty(0, np.int64)]
        for distances in _iter_centroid_distances(vectors, self.centres):
            kth_distance = np.partition(distances, probes.count - 1, axis=1)[
                :, probes.count - 1
            ]
            cutoffs = np.maximum(kth_distance, distances.min(axis=1) + probes.slack)
            rows, list_ids = np.nonzero(distances <= cutoffs[:, None])
            probed_ids.append(
                list_ids[np.lexsort((distances[rows, list_ids], rows))].astype(np.int32)
            )
            sizes.append(np.bincount(rows))
        return np.concatenate(probed_ids), np.concatenate(sizes)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual codes and reconstruction error."""
        codes, squared_error = [], 0
        for subvectors, codebook in zip(
            _split_subspaces(vectors - self.centres[list_ids]), self.codebooks
        ):
            codes.append(_find_nearest_centroids(subvectors, codebook, 1)[:, 0])
            squared_error += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_error)

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from one list's encoded vectors (rows) to raw queries (columns).

        Each subspace has a lookup table of every code's contribution for every query, so computing
        a distance takes one lookup per subspace.
        """
        residuals = queries - self.centres[list_id]
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            distances += lookup_table[code]
        return distances

    def sufficient_probes(
        self,
        held_out: np.ndarray,
        cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> ProbeSettings:
        """Calibrate a probe count and a slack that each achieve ``recall`` on worst-case pairs.

        Calibration pairs are generated symmetrically around the ``held_out`` vectors, at exactly
        the given cosine similarity. A pair is found if either vector probes the other's list. Do
        not pass training vectors: the centroids are fitted to them, so they need far fewer probes
        than unseen vectors.
        """
        midpoints = held_out[np.arange(CALIBRATION_PAIRS) % len(held_out)]
        tangents = rng.standard_normal(midpoints.shape)
        tangents = normalize_rows(
            tangents - midpoints * (tangents * midpoints).sum(axis=1, keepdims=True)
        )
        half_angle = math.acos(cosine) / 2
        endpoints = [
            math.cos(half_angle) * midpoints + sign * math.sin(half_angle) * tangents
            for sign in (1, -1)
        ]
        num_probes = 16
        while True:
            left_lists, right_lists = (
                self.nearest_lists(vectors, num_probes) for vectors in endpoints
            )
            hits = (left_lists == right_lists[:, :1]) | (
                right_lists == left_lists[:, :1]
            )
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                break
            num_probes *= 4
        centroids = [
            self.centres[list_ids[:, 0]] for list_ids in (left_lists, right_lists)
        ]
        margins = [
            (
                np.square(endpoint - other_centroid)
                - np.square(endpoint - own_centroid)
            ).sum(axis=1)
            / 2
            for endpoint, own_centroid, other_centroid in zip(
                endpoints, centroids, centroids[::-1]
            )
        ]
        slack = np.quantile(np.minimum(*margins), recall, method="higher")
        return ProbeSettings(int(meets_recall.argmax()) + 1, float(slack))


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, vectors.shape[1] // SUBSPACE_WIDTH, axis=1)


def _iter_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of half squared distances to the centroids, minus a per-point constant."""
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    half_norms = np.square(centroids).sum(axis=1) / 2
    for start in range(0, len(points), batch_size):
        yield half_norms - points[start : start + batch_size] @ centroids.T


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    count = min(count, len(centroids))
    nearest = [np.empty((0, count), np.int32)]
    for distances in _iter_centroid_distances(points, centroids):
        if count == 1:
            nearest.append(distances.argmin(axis=1, keepdims=True))
        else:
            top_indices = np.argpartition(distances, count - 1, axis=1)[:, :count]
            order = np.take_along_axis(distances, top_indices, axis=1).argsort(axis=1)
            nearest.append(np.take_along_axis(top_indices, order, axis=1))
    return np.concatenate(nearest, dtype=np.int32)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids, 1)[:, 0]
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids
