"""b-bit MinHash of word shingles, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wipeledger.llm.batches import to_list_array, to_utf8_bytes
from wipeledger.llm.words import (
    SPLIT_AT_WHITESPACE,
    Words,
    count_by_row,
    splitmix64_mix,
)

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, buckets: array<bigint>, signature: array<bigint>>"
)
# Maximum probability that a pair exactly at the threshold shares no LSH bucket. It drops steeply above the threshold.
MISS_PROBABILITY = 1e-5
# Reject a pair only if its estimated similarity is this many standard deviations below the threshold.
ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash sketching for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least `percent` / 100.
    A signature stores the low `bits` bits of each of `hashes` min-hash values. `hashes` must be a multiple of 64.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that MISS_PROBABILITY allows, which minimises false positives."""
        miss_probs = {
            rows: (1 - (self.percent / 100) ** rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes)
        }
        return max(
            (
                rows
                for rows, miss_prob in miss_probs.items()
                if miss_prob <= MISS_PROBABILITY
            ),
            default=1,
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's distinct shingle count, LSH bucket per band and packed signature."""
        words = Words(to_utf8_bytes(texts), SPLIT_AT_WHITESPACE)
        min_hashes = self._minima(words)
        rows = self.band_rows
        bands = self.hashes // self.band_rows
        buckets = (
            min_hashes[:, : rows * bands].reshape(len(texts), bands, rows).sum(axis=2)
        )
        low_bits = (
            min_hashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        signatures = np.packbits(low_bits).view(np.uint64).reshape(len(texts), -1)
        list_arrays = [
            to_list_array(m.ravel().view(np.int64), np.arange(len(m) + 1) * m.shape[1])
            for m in (buckets, signatures)
        ]
        shingle_counts = np.diff(self._shingle_sets(words)[1])
        return pa.StructArray.from_arrays(
            [shingle_counts, *list_arrays], ["n_shingles", "buckets", "signature"]
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as small, collision-free ids, comparable only within this batch."""
        shingles, offsets = self._shingle_sets(
            Words(to_utf8_bytes(texts), SPLIT_AT_WHITESPACE)
        )
        return np.split(shingles, offsets[1:-1])

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return a 64-bit hash for each shingle of each text. Hashes are stable across tasks."""
        words = Words(to_utf8_bytes(texts), SPLIT_AT_WHITESPACE)
        rows, hashes = words.ngram_hashes(words.hashes(), self.shingle_words)
        return to_list_array(
            hashes.view(np.int64), np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Convert signatures to a uint64 array indexed by (text, bit, machine word)."""
        return (
            signatures.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, self.hashes // 64)
        )

    def estimate(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for chance collisions in the low bits."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signatures ^ other_signatures, axis=-2)
        ).sum(axis=-1)
        return 1 - mismatches / self.hashes / (1 - 2**-self.bits)

    def may_be_similar(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair could reach the similarity threshold, allowing for estimation error."""
        no_collision_prob = 1 - 2**-self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        std_dev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes)
            / no_collision_prob
        )
        return (
            self.estimate(signatures, other_signatures)
            >= self.percent / 100 - ESTIMATE_MARGIN * std_dev
        )

    def _shingle_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = words.ngrams(words.numbers(), self.shingle_words)
        shingle_ids = next(columns)
        for column in columns:
            shingle_ids = (
                pa.array(shingle_ids << 32 | column)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        shingles, _, offsets = count_by_row(rows, shingle_ids, len(words.offsets) - 1)
        return shingles, offsets

    def _minima(self, words: Words) -> np.ndarray:
        """Return each text's minimum shingle hash per permutation, remixed so that all bits are uniform."""
        rows, shingles = words.ngram_hashes(words.hashes(), self.shingle_words)
        shingles = shingles.astype(np.uint32)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        seeds = splitmix64_mix(np.arange(1, self.hashes + 1, dtype=np.uint64))
        min_hashes = np.zeros((len(words.offsets) - 1, self.hashes), np.uint64)
        permutation_minima = [
            np.minimum.reduceat(shingles * factor, starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
        min_hashes[rows[starts]] = np.transpose(permutation_minima)
        return splitmix64_mix(min_hashes + seeds)
