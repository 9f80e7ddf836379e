"""A support vector machine (SVM) with a string subsequence kernel (Lodhi et al., 2002).

Word similarity is based on shared three-byte subsequences, which need not be contiguous: each
skipped byte multiplies the weight by ``DECAY``. This makes the kernel robust to character
insertions and deletions. The kernel is normalized, and both word boundaries count as symbols.

The SVM is trained on Nystroem features (Williams and Seeger, 2001), the kernel values against a
small set of landmark words. Its decision function is then reduced to one weight per subsequence, so
scoring cost is independent of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

DECAY = 0.5
# The bias is fixed, not learned, so words unlike any training example are classified as negative.
BIAS = -1.0
_SUBSEQUENCE_BATCH_SIZE = 2**17


class SvmModel(NamedTuple):
    """A trained decision function, stored as one weight per subsequence in the vocabulary."""

    subsequences: np.ndarray
    weights: np.ndarray


def compute_kernel_matrix(
    words: Sequence[bytes], landmarks: Sequence[bytes]
) -> np.ndarray:
    """Compute the kernel value, in [0, 1], between each non-empty word and each landmark."""
    vocab = _unique_subsequences(landmarks)
    landmark_features = np.zeros((len(landmarks), len(vocab)), np.float32)
    for rows, features in _iter_dense_features(landmarks, vocab):
        landmark_features[rows] = features
    kernel_matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for rows, features in _iter_dense_features(words, vocab):
        kernel_matrix[rows] = features @ landmark_features.T
    return kernel_matrix


def fit(
    words: Sequence[bytes],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Sequence[bytes],
) -> SvmModel:
    """Train on words labeled 1 or -1, using squared hinge loss weighted by ``sample_weights``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    linear_weights = _fit_linear_svm(
        compute_kernel_matrix(words, landmarks) @ whitening, labels, sample_weights
    )

    vocab = _unique_subsequences(landmarks)
    coefficients = whitening @ linear_weights
    weights = sum(
        coefficients[rows] @ features
        for rows, features in _iter_dense_features(landmarks, vocab)
    )
    return SvmModel(vocab, weights.astype(np.float32))


def compute_margins(model: SvmModel, words: Sequence[bytes]) -> np.ndarray:
    """Evaluate the decision function for each non-empty word."""
    weight_table = np.zeros(2**24, np.float32)
    weight_table[model.subsequences] = model.weights
    margins = np.zeros(len(words))
    for rows, keys, decays, norms in _expand_subsequences(words):
        margins[rows] = (weight_table.take(keys) * decays).sum(axis=1) / norms + BIAS
    return margins


def _expand_subsequences(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, subsequence keys, decays and norms for batches of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    joined = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    for length in np.unique(lengths):
        first, second, third = np.array(list(combinations(range(length + 2), 3))).T
        decays = (DECAY ** (third - first - 2)).astype(np.float32)
        group_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            group_rows, len(group_rows) * len(decays) // _SUBSEQUENCE_BATCH_SIZE + 1
        ):
            symbols = joined[starts[rows, None] + np.arange(length + 2)].astype(
                np.int32
            )
            keys = (
                (symbols << 16)[:, first]
                | (symbols << 8)[:, second]
                | symbols[:, third]
            )
            yield rows, keys, decays, _compute_norms(symbols)


def _compute_norms(symbols: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(K(x, x))`` for each row, using the recurrence for the unnormalized kernel."""
    gaps = np.arange(symbols.shape[1]) - np.arange(symbols.shape[1])[:, None] - 1
    decay_matrix = np.where(gaps >= 0, DECAY**gaps, 0).astype(np.float32)
    matches = partial_kernel = (symbols[:, :, None] == symbols[:, None, :]).astype(
        np.float32
    )
    for _ in range(2):
        partial_kernel = matches * (decay_matrix.T @ partial_kernel @ decay_matrix)
    return np.sqrt(partial_kernel.sum(axis=(1, 2)))


def _unique_subsequences(words: Sequence[bytes]) -> np.ndarray:
    return np.unique(
        np.concatenate([keys.ravel() for _, keys, _, _ in _expand_subsequences(words)])
    )


def _iter_dense_features(
    words: Sequence[bytes], vocab: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row indices and normalized features for the subsequences in ``vocab``."""
    for rows, keys, decays, norms in _expand_subsequences(words):
        for batch in np.array_split(np.arange(len(rows)), len(rows) // 256 + 1):
            columns = np.searchsorted(vocab, keys[batch]) % len(vocab)
            values = (vocab[columns] == keys[batch]) * decays / norms[batch, None]
            features = np.zeros((len(batch), len(vocab)), np.float32)
            np.add.at(features, (np.arange(len(batch))[:, None], columns), values)
            yield rows[batch], features


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimize the regularized squared hinge loss with Newton's method (Chapelle, 2007)."""

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights + BIAS), 0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + sample_weights @ hinge_loss(weights) ** 2

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        is_support = hinge_loss(weights) > 0
        weighted_features = features[is_support].T * sample_weights[is_support].astype(
            np.float32
        )
        hessian = weighted_features @ features[is_support] + np.eye(len(weights))
        newton_weights = np.linalg.solve(
            hessian, weighted_features @ (labels[is_support] - BIAS).astype(np.float32)
        )
        step = newton_weights.astype(np.float32) - weights
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(next_weights) >= 0.999 * objective(weights):
            return next_weights
        weights = next_weights
