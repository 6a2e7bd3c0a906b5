"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

from collections.abc import Iterable, Sequence

import numpy as np

from gatetally.llm.arrays import lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separator bytes to spaces."""
    separators = set(separators)
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_SPLIT_TABLE = make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words:
    """A tokenized batch of UTF-8 texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        self._text = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._text, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self._hashes = self._word_hashes()

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, joined by single spaces."""
        return b" ".join(self._text[self._starts[start] : self._ends[end - 1]].split())

    def shingle_counts(self, width: int) -> np.ndarray:
        """Return the number of ``width``-word shingles in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each ``width``-word shingle. Shingles never cross text boundaries."""
        return concat_ranges(self.offsets[:-1], self.shingle_counts(width))

    def shingles(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle at each start index."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = hashes * _GOLDEN_GAMMA + self._hashes[offset:][starts]
        return _mix(hashes)

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by splitting it into 8-byte chunks, mixing each chunk with its position, and summing."""
        lengths = self._ends - self._starts
        chunk_counts = (lengths + 7) // 8
        remaining_bytes = np.repeat(lengths, chunk_counts) - 8 * concat_ranges(
            0, chunk_counts
        )
        uint64_view = np.ndarray(len(self._text) - 7, "<u8", self._text, strides=1)
        chunks = (
            uint64_view[np.repeat(self._ends, chunk_counts) - remaining_bytes]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        chunk_hashes = _mix(
            _mix(chunks) + remaining_bytes.astype(np.uint64) * _GOLDEN_GAMMA
        )
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)
