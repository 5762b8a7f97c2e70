"""Vectorised word splitting and hashing for batches of texts, using flat arrays to avoid per-word Python loops."""

import string
from collections.abc import Iterator

import numpy as np

from wipeledger.llm.batches import (
    split_bytes,
    lengths_to_offsets,
    indices_within_segments,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _make_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII `separators` to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


SPLIT_AT_WHITESPACE = _make_normalization_table(string.whitespace)
SPLIT_AT_PUNCTUATION = _make_normalization_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def count_by_row(
    rows: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct 32-bit values, their counts within the row, and the row offsets."""
    keys, counts = np.unique(rows << 32 | values.astype(np.int64), return_counts=True)
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(row_count + 1) << 32),
    )


class Words:
    """The space-delimited words of `texts` after applying `normalization_table`. `rows` maps each word to its text."""

    def __init__(self, texts: list[bytes], normalization_table: bytes):
        # Pad with spaces so the last word can be read in 8-byte chunks.
        self._data = b" ".join([*texts, b" " * 8]).translate(normalization_table)
        self._inside = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes, that is stable across tasks."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = indices_within_segments(chunk_counts) << 3
        windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = (
            windows[np.repeat(self._starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        salted_chunks = chunks + remaining_bytes.view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        return np.add.reduceat(
            splitmix64_mix(salted_chunks), lengths_to_offsets(chunk_counts)[:-1]
        )

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free ids starting at 1. Ids are only valid within this batch."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._inside]
        return (
            split_bytes(word_bytes, lengths_to_offsets(self.lengths))
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
            + 1
        )

    def ngrams(
        self, values: np.ndarray, n: int
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return the row index of each word n-gram, and one array of `values` for each of the `n` positions.

        A text with at least one but fewer than `n` words yields a single zero-padded n-gram.
        """
        positions = np.arange(len(self.rows))
        row_ends = self.offsets[1:][self.rows]
        starts = np.flatnonzero(
            (positions + n <= row_ends) | (positions == self.offsets[self.rows])
        )
        remaining_words = row_ends[starts] - starts
        return self.rows[starts], (
            values.take(starts + offset, mode="clip") * (offset < remaining_words)
            for offset in range(n)
        )

    def ngram_hashes(
        self, word_hashes: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each word n-gram, computed from `word_hashes`."""
        if n == 1:
            return self.rows, word_hashes
        rows, columns = self.ngrams(word_hashes, n)
        combined = np.uint64(n)
        for column in columns:
            combined = splitmix64_mix(combined + column)
        return rows, combined
