"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash
in a 16-bit register, as a leading-zero count plus the ten bits after the first set bit. This is a
quarter of the size of a MinHash, at the cost of a few random collisions that can be corrected for.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.batches import (
    GOLDEN_GAMMA,
    EncodedWords,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0

_FLOAT_BITS = 53


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle ``hashes``, concatenated and delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles of ASCII-lowercased text. A shorter text is one shingle."""
        words = EncodedWords.split(pc.ascii_lower(texts))
        word_counts, padding = words.counts(), width - 1
        text_starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded[concat_ranges(text_starts, word_counts)] = words.hashes()
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        shingle_starts = concat_ranges(text_starts, shingle_counts)
        hashes = padded[shingle_starts]
        for step in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + padded[step:][shingle_starts]
        hashes = mix64(hashes)
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_distinct = _run_start_mask(hashes, offsets)
        return cls(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def registers(self) -> np.ndarray:
        """Return one row of HyperMinHash registers per set."""
        buckets = (self.hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        min_indices = np.flatnonzero(_run_start_mask(buckets, self.offsets))
        suffixes = (
            self.hashes[min_indices]
            << np.uint64(BUCKET_BITS)
            >> np.uint64(64 - _FLOAT_BITS)
        )
        fraction, exponent = np.frexp(np.maximum(suffixes, 1).astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.full((len(self.offsets) - 1, BUCKETS), EMPTY_REGISTER, "<u2")
        set_indices = np.searchsorted(self.offsets, min_indices, side="right") - 1
        first_set_bit = _FLOAT_BITS + 1 - exponent
        registers[set_indices, buckets[min_indices]] = (
            first_set_bit << MANTISSA_BITS | mantissa
        )
        return registers


class OverlapCounter:
    """Computes intersection sizes between the sets in a ``ShingleSets``. No set may be empty."""

    def __init__(self, sets: ShingleSets) -> None:
        unique_hashes, self.codes = np.unique(sets.hashes, return_inverse=True)
        self.offsets = sets.offsets
        self.is_own = np.zeros(len(unique_hashes), bool)

    def between(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self.codes[self.offsets[query] : self.offsets[query + 1]]
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        self.is_own[query_codes] = True
        is_shared = self.is_own[
            self.codes[concat_ranges(self.offsets[candidates], sizes)]
        ]
        self.is_own[query_codes] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


def registers_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` at ``similarity``, or 1."""
    miss_rates = {
        n: (1 - similarity**n) ** (BUCKETS // n) for n in range(1, BUCKETS + 1)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= max_miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit LSH key per band of ``width`` registers for each sketch.

    Sketches are densified first: each empty register copies the first non-empty one in its own
    random probe order (Shrivastava, 2017). Otherwise two short texts could match on a whole band
    because of a single shared shingle.
    """
    priorities = np.random.default_rng(0).integers(
        1, 1 << 24, (BUCKETS, BUCKETS), np.uint32
    )
    np.fill_diagonal(priorities, 0)
    probes = priorities << BUCKET_BITS | np.arange(BUCKETS, dtype=np.uint32)[:, None]
    dense = registers.astype(np.uint64)
    for row in np.flatnonzero(registers.any(axis=1) & ~registers.all(axis=1)):
        dense[row] = dense[
            row, probes[registers[row] != EMPTY_REGISTER].min(axis=0) % BUCKETS
        ]

    num_bands = BUCKETS // width
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(registers), 1))
    for offset in range(width):
        keys = keys * GOLDEN_GAMMA + dense[:, offset : num_bands * width : width]
    return mix64(keys).view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each candidate and the number of buckets used."""
    matches = np.count_nonzero(
        (candidates == query) & (query != EMPTY_REGISTER), axis=1
    )
    used_buckets = np.count_nonzero(candidates | query, axis=1)
    return (
        matches - expected_collisions(query_size, candidate_sizes)
    ) / used_buckets, used_buckets


def expected_collisions(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of these sizes."""
    levels = np.arange(
        max(int(query_size).bit_length() - BUCKET_BITS, 0) + MANTISSA_BITS
    )
    log_survival = np.log1p(-(0.5 ** (BUCKET_BITS + levels)))
    query_probs = np.diff(np.exp(query_size * log_survival))
    candidate_probs = np.diff(np.exp(np.outer(candidate_sizes, log_survival)), axis=1)
    return candidate_probs @ query_probs * BUCKETS / (1 << MANTISSA_BITS)


def _run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value or start a new set."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]
