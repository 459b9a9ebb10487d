"""Word tokenization and memoization of per-word computations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from refinery.llm.batches import (
    get_bytes_and_offsets,
    from_bytes,
    segment_indices,
    segment_sums,
    slice_by_bytes,
)

MEMO_BYTES = 64 * 2**20
CHUNK_BYTES = 2**13

# Tabulation hashing: sum one random value per (position, byte) pair. Positions wrap around in longer words.
_HASHED_POSITIONS = 32
_BYTE_HASHES = np.random.default_rng(0).integers(
    2**32, size=_HASHED_POSITIONS * 256, dtype=np.uint32
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in `texts`, including their leading whitespace, and the word offsets of each text.

    Texts are split wherever ASCII whitespace follows a visible character, so concatenating the words restores them.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = word_end_mask(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


def word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets (0 to `len(data)` inclusive) where ASCII whitespace follows a visible character."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = ((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))[1:] & (
        data[:-1] > 0x20
    )
    ambiguous = np.flatnonzero(is_end[1:] & (data >= 0x80)) + 1
    is_end[ambiguous] = ~np.isin(
        data[ambiguous - 2].astype(np.int32) << 8 | data[ambiguous - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    return is_end


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and remove all non-letter characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(pc.ascii_ltrim_whitespace(words)), r"\PL+", ""
    )


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return all code points and the word index of each."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, np.repeat(
        np.arange(len(words)), pc.utf8_length(padded).to_numpy()
    )


def extend_hash(hashes: np.ndarray | int, code_points: np.ndarray) -> np.ndarray:
    """Update each 32-bit sequence hash with one more code point. The high bits are the best mixed."""
    return ((hashes ^ (hashes >> 15)) + code_points) * np.uint32(0x9E3779B1)


class WordCache:
    """Memoize a vectorized per-word function. Results never depend on the cache state.

    Each word hashes to a slot holding the index of the last word cached there. The two words are compared, so a
    collision only causes a recomputation. The cache is cleared once it exceeds `max_bytes` (default `MEMO_BYTES`).
    A quarter of that is for the slots, and the rest for the words and results, which are held twice during an append.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int | None = None
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            self._places.nbytes + 2 * (self._words.nbytes + self._answers.nbytes)
            > self._limit
        ):
            self._forget()
        encoded = words.cast(pa.string()).dictionary_encode()
        slots = _hash_words(encoded.dictionary) % len(self._places)
        indices = self._places.take(slots)
        is_miss = pc.not_equal(self._words.take(indices), encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = encoded.dictionary.filter(is_miss)
            computed = [
                self._compute(new_words[chunk])
                for chunk in slice_by_bytes(new_words, CHUNK_BYTES)
            ]
            indices[is_miss] = self._places[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._answers = pa.concat_arrays([self._answers, *computed])
        return self._answers.take(indices).take(encoded.indices)

    @property
    def _limit(self) -> int:
        return self._max_bytes or MEMO_BYTES

    def _forget(self) -> None:
        self._places = np.zeros(self._limit // 16 + 1, np.int32)
        self._words = pa.array([" "])
        self._answers = self._compute(self._words)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    positions = (
        segment_indices(np.zeros(len(words), np.int64), np.diff(offsets))
        & _HASHED_POSITIONS - 1
    )
    return segment_sums(_BYTE_HASHES.take(positions << 8 | data), offsets)
