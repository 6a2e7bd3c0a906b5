"""Hashed character n-gram features for the text classifiers."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gatetally.llm.arrays import value_counts

_SPACE = ord(" ")
_BASIC_PLANE = 0x10000
# Fibonacci hashing multiplier (2^32 / golden ratio): the high bits of the product depend on every bit of the input.
_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounts(NamedTuple):
    """A sparse count matrix with one row per text, stored as row lengths, feature indices and counts."""

    lengths: np.ndarray
    features: np.ndarray
    counts: np.ndarray


class NgramHasher:
    """Counts n-grams of the given ``sizes`` in ``2 ** bits`` hash buckets. Create one instance per task.

    Letters are lowercased, and punctuation, whitespace and control characters are replaced with spaces. Each text is
    padded with a space on both ends.
    """

    def __init__(self, sizes: Sequence[int], bits: int):
        self._sizes = sizes
        self._bits = bits
        self._folded = np.array(
            [_normalize_char(chr(code_point)) for code_point in range(_BASIC_PLANE)],
            np.uint32,
        )

    def count(
        self, texts: Sequence[bytes], wanted: np.ndarray | None = None
    ) -> NgramCounts:
        """Count the n-grams in complete UTF-8 texts. ``wanted`` is an optional boolean mask of buckets to include."""
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        code_points = np.where(
            code_points < _BASIC_PLANE,
            self._folded.take(code_points, mode="clip"),
            code_points,
        )
        key_type = np.uint32 if len(texts) << self._bits < 2**32 else np.uint64
        row_keys = np.arange(len(texts) + 1, dtype=key_type) << self._bits
        char_row_keys = np.repeat(row_keys[:-1], [len(text) for text in padded])

        keys = []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for size in range(1, max(self._sizes) + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
            ) * _MULTIPLIER
            if size in self._sizes:
                features = hashes >> (32 - self._bits)
                ngram_row_keys = char_row_keys[: len(hashes)]
                mask = ngram_row_keys == char_row_keys[size - 1 :]
                if wanted is not None:
                    mask &= wanted.take(features)
                keys.append((ngram_row_keys | features)[mask])
        unique_keys, counts = value_counts(np.concatenate(keys))
        features = (unique_keys & (2**self._bits - 1)).astype(np.int32)
        return NgramCounts(
            np.diff(np.searchsorted(unique_keys, row_keys)), features, counts
        )


def _normalize_char(character: str) -> int:
    category = unicodedata.category(character)
    return (
        _SPACE if category[0] in "PZ" or category == "Cc" else ord(character.lower()[0])
    )
