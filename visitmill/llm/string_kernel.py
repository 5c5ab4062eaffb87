"""A gap-weighted subsequence kernel on words, and an SVM trained on its Nystrom features.

References: Lodhi et al., "Text Classification using String Kernels", 2002; Williams and Seeger, "Using the
Nystrom Method to Speed Up Kernel Machines", 2001.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitmill.llm.batches import (
    SparseTable,
    hash_ngrams,
    find_run_starts,
    to_code_points,
)

# Batch size for computing kernel values.
WORDS_PER_BATCH = 256
# Each task clears its score cache once the cached words exceed this size.
MAX_CACHE_BYTES = 16 << 20


class SubsequenceKernel(NamedTuple):
    """Word similarity based on shared subsequences of ``length`` characters, including word boundaries.

    A subsequence may skip up to ``max_gaps`` characters, each of which multiplies its weight by ``decay``. The
    cosine similarity of two weight vectors is raised to ``degree`` to suppress chance overlap between unrelated words.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.9
    degree: int = 3

    def weights(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and weight of each distinct subsequence, with weights L2-normalized per word."""
        code_points, rows = to_code_points(words)
        packed = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            positions, hashes = hash_ngrams(code_points, rows, (0, *offsets))
            packed.append(
                rows[positions] << 44
                | (hashes & (1 << 40) - 1) << 4
                | offsets[-1] + 1 - self.length
            )
        packed = np.sort(np.concatenate(packed))
        run_starts = find_run_starts(packed >> 4)
        weights = np.add.reduceat(
            (self.decay ** np.arange(16))[packed & 15], run_starts
        )
        rows = packed[run_starts] >> 44
        hashes = packed[run_starts] >> 4 & (1 << 40) - 1
        return rows, hashes, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class Landmarks:
    """The Nystrom landmark words against which the kernel is evaluated."""

    def __init__(self, words: list[str], kernel: SubsequenceKernel) -> None:
        self.words = pa.array(words, pa.string())
        self.kernel = kernel
        rows, hashes, weights = kernel.weights(self.words)
        self._table = SparseTable(hashes, rows, weights, len(words))

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.zeros((0, len(self.words)), np.float32), *self.steps(words)]
        )

    def steps(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the rows of :meth:`matrix` in batches."""
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = words.slice(start, WORDS_PER_BATCH)
            cosines, _ = self._table.sums(*self.kernel.weights(batch), len(batch))
            values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                values *= cosines
            yield values


class KernelExpansion:
    """A cached callable that scores each word as the sum of its landmark kernel values weighted by ``coefficients``."""

    def __init__(self, landmarks: Landmarks, coefficients: np.ndarray) -> None:
        self.landmarks = landmarks
        self.coefficients = coefficients.astype(np.float32)
        self._forget()

    def __call__(self, words: pa.Array) -> np.ndarray:
        if self._words.nbytes > MAX_CACHE_BYTES:
            self._forget()
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0).cast(self._words.type)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._values = np.concatenate(
            [
                self._values,
                *(
                    batch @ self.coefficients
                    for batch in self.landmarks.steps(uncached)
                ),
            ]
        )
        return self._values[indices]

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), np.zeros(0)


def fit_nystrom_svm(
    kernel_matrix: np.ndarray,
    is_positive: np.ndarray,
    gram_matrix: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss and return its landmark coefficients and intercept.

    ``kernel_matrix`` holds the example-to-landmark kernel values and ``gram_matrix`` the landmark-to-landmark ones.
    Whitening the former by the latter gives the Nystrom features, on which a linear SVM is fitted.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
    whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    weights, intercept = fit_linear_svm(
        kernel_matrix @ whitening.astype(np.float32), is_positive, cost
    )
    return whitening @ weights, intercept


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize ``|w|^2 + cost * sum(max(0, 1 - margin)^2)``.

    Takes Newton steps until the loss stops improving.
    """
    signed_features = np.ones((len(features), features.shape[1] + 1), np.float32)
    signed_features[:, :-1] = features
    signed_features[~is_positive] *= -1

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_features @ weights.astype(np.float32), 0).astype(
            np.float64
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(hinge_losses(weights) ** 2)

    weights = np.zeros(signed_features.shape[1])
    while True:
        support = signed_features[hinge_losses(weights) > 0]
        optimum = np.linalg.solve(
            np.eye(len(weights)) / cost + support.T @ support,
            support.sum(axis=0, dtype=float),
        )
        next_weights = min(
            (weights + (optimum - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-6):
            return weights[:-1], float(weights[-1])
        weights = next_weights
