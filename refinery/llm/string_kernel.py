"""Gap-weighted subsequence kernel for words, with Nyström feature approximation.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger, "Using the Nyström
Method to Speed Up Kernel Machines" (2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from refinery.llm.batches import sizes_to_offsets, segment_indices
from refinery.llm.words import extend_hash, padded_code_points

DECAY = 0.9
MAX_WORD_SKIPS = 3
MAX_LANDMARK_SKIPS = 1

_HASH_BITS = 20
_SKIP_BITS = 2


class _SubsequenceFeatures(NamedTuple):
    """Sparse features: the word index, hash and weight of each distinct subsequence, plus each word's L2 norm."""

    owners: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray
    norms: np.ndarray


class SubsequenceKernel:
    """Similarity between words and a fixed set of landmark words: 0 for no overlap, 1 for identical words.

    A word is represented by its set of three-character subsequences, including start and end markers. A subsequence
    may skip up to `MAX_WORD_SKIPS` characters, and each skip multiplies its weight by `DECAY`. Landmarks are limited
    to `MAX_LANDMARK_SKIPS`, so each of their subsequences still matches after two characters are inserted into it.
    The kernel is the dot product raised to the sixth power.

    Two variants are computed. The tolerant variant ignores a word's unmatched subsequences, so it detects `idiot` in
    `idxiot`. The strict variant is normalised by the word's norm, so it distinguishes `loser` from `closer`. The
    classifier learns a weight for both variants of each landmark.
    """

    def __init__(self, landmarks: Sequence[str]):
        words = pa.array(landmarks, pa.string())
        self._landmarks = _extract_subsequence_features(words, MAX_LANDMARK_SKIPS)
        order = np.argsort(self._landmarks.subsequences, kind="stable")
        self._owners = self._landmarks.owners[order]
        self._weights = (
            self._landmarks.weights[order] / self._landmarks.norms[self._owners] ** 2
        )
        self._bounds = sizes_to_offsets(
            np.bincount(self._landmarks.subsequences, minlength=2**_HASH_BITS)
        ).astype(np.int32)
        self._own_scales = _sixth_power(
            _extract_subsequence_features(words, MAX_WORD_SKIPS).norms
        )

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return one row per word: the tolerant kernel values for all landmarks, followed by the strict values."""
        features = _extract_subsequence_features(words, MAX_WORD_SKIPS)
        tolerant = _sixth_power(self._overlaps(features))
        return np.hstack(
            [
                tolerant,
                tolerant
                * self._own_scales
                / _sixth_power(np.maximum(features.norms, 1))[:, None],
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection for kernel rows: the inverse square root of the landmark Gram matrix."""
        norms = self._landmarks.norms
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._overlaps(self._landmarks) * norms / norms[:, None]) ** 6
        )
        is_significant = eigenvalues > 1e-4
        return np.kron(
            np.eye(2),
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        ).astype(np.float32)

    def _overlaps(self, features: _SubsequenceFeatures) -> np.ndarray:
        """Compute sparse dot products with the landmarks, divided by each landmark's squared norm."""
        starts = self._bounds[features.subsequences]
        counts = self._bounds[features.subsequences + 1] - starts
        shared = np.flatnonzero(counts)
        counts = counts[shared]
        shape = (len(features.norms), len(self._landmarks.norms))
        matches = segment_indices(starts[shared], counts)
        flat_indices = (
            np.repeat(features.owners[shared] * shape[1], counts)
            + self._owners[matches]
        )
        products = np.repeat(features.weights[shared], counts) * self._weights[matches]
        return np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(shape)


def _sixth_power(values: np.ndarray) -> np.ndarray:
    squares = np.square(values, dtype=np.float32)
    return squares * squares * squares


def _extract_subsequence_features(
    words: pa.Array, max_skips: int
) -> _SubsequenceFeatures:
    code_points, word_indices = padded_code_points(words)
    char_hashes = extend_hash(0, code_points)
    keys = []
    for skips in range(max_skips + 1):
        span = skips + 2
        starts = np.flatnonzero(word_indices[:-span] == word_indices[span:])
        prefix_hashes = char_hashes[starts]
        last_chars = code_points[starts + span]
        base_keys = word_indices[starts] << _HASH_BITS + _SKIP_BITS | skips
        for middle in range(1, span):
            hashes = (
                extend_hash(
                    extend_hash(prefix_hashes, code_points[starts + middle]), last_chars
                )
                >> 32 - _HASH_BITS
            )
            keys.append(base_keys | hashes << _SKIP_BITS)

    # Deduplicate subsequences within each word, keeping the occurrence with the fewest skips.
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys >> _SKIP_BITS, prepend=-1) != 0]
    word_indices = keys >> _HASH_BITS + _SKIP_BITS
    weights = (DECAY ** np.arange(2**_SKIP_BITS))[keys & 2**_SKIP_BITS - 1]
    norms = np.sqrt(np.bincount(word_indices, weights**2, len(words)))
    return _SubsequenceFeatures(
        word_indices, keys >> _SKIP_BITS & 2**_HASH_BITS - 1, weights, norms
    )
