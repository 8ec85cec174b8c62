"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from specloom.llm.arrays import mix64

# Cell width as a multiple of the distance threshold. Values near this minimize the cost of a given recall.
_CELL_WIDTH = 6.0
# Tables are sized so that this many orthogonal vectors are expected to share a vector's cell.
_FALSE_POSITIVES_PER_CELL = 0.05
# Inputs are rounded to multiples of this so that projections are exact and every machine computes the same cell.
_GRID_STEP = 2.0**-16


@dataclass(frozen=True)
class StableHash:
    """``n_tables`` hash functions of ``n_projections`` quantized projections each."""

    n_tables: int
    n_projections: int
    width: float
    seed: int = 0

    @classmethod
    def design(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> "StableHash":
        """Choose parameters for ``n_vectors`` with a false negative rate of at most ``miss_rate`` at ``min_cosine``."""
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 2**-6)
        width = _CELL_WIDTH * max_distance
        reduction_factor = max(n_vectors, 1) / _FALSE_POSITIVES_PER_CELL
        n_projections = math.ceil(
            math.log(reduction_factor)
            / -math.log(collision_probability(math.sqrt(2), width))
        )
        table_recall = collision_probability(max_distance, width) ** n_projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
            n_projections,
            width,
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table. Buckets are not shared across tables or vector dimensions."""
        directions, offsets, weights = _sample_hash_parameters(self, vectors.shape[1])
        normalized = snap_to_grid(unit_vectors(vectors))
        cells = (
            np.floor((normalized @ directions + offsets) / self.width)
            .astype(np.int64)
            .view(np.uint64)
        )
        terms = (2 * cells + 1) * weights
        return mix64(
            terms.reshape(len(vectors), self.n_tables, self.n_projections).sum(axis=2)
        )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one quantized Gaussian projection maps two points at ``distance`` to one cell."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID_STEP) * _GRID_STEP


@lru_cache(maxsize=4)
def _sample_hash_parameters(
    hasher: StableHash, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hasher.seed, dimension])
    count = hasher.n_tables * hasher.n_projections
    directions = snap_to_grid(rng.standard_normal((dimension, count)))
    return (
        directions,
        rng.uniform(0, hasher.width, count),
        rng.integers(2**64, size=count, dtype=np.uint64),
    )
