"""Vectorised helpers for processing Arrow text batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# The odd number nearest to 2 ** 64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row into about ``slice_bytes`` of ``text`` each, to bound memory usage.

    Unused Arrow memory is released at the end, since the worker process outlives the task.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // slice_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def polynomial_hashes(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each non-empty slice of unsigned ``symbols`` via prefix sums."""
    powers = np.cumprod(np.full(len(symbols), GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(len(symbols), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(symbols * powers))
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``offsets`` as a binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a binary value."""
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode the output of ``matrix_to_binary``. Requires at least one value."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return to_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), -1)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts: ``codes`` index a distinct ``vocabulary``.

    Text ``i`` corresponds to ``codes[offsets[i]:offsets[i + 1]]``. Expensive operations run once
    per vocabulary entry, and the results are then looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace. Null texts produce no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> EncodedWords:
        """Dictionary-encode lists of strings, dropping empty strings."""
        strings = lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        non_empty = pc.binary_length(strings).to_numpy() > 0
        if not non_empty.all():
            strings = strings.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = strings.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def folded(self, pattern: str) -> EncodedWords:
        """Lowercase the words and split them further on the regex ``pattern``."""
        parts = EncodedWords.from_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), pattern)
        )
        counts = parts.counts()[self.codes]
        codes = parts.codes[concat_ranges(parts.offsets[self.codes], counts)]
        return EncodedWords(
            parts.vocabulary, codes, lengths_to_offsets(counts)[self.offsets]
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in input order."""
        return self.vocabulary_hashes()[self.codes]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, given per vocabulary entry, over the words of each text."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.counts() > 0
        starts = self.offsets[:-1][non_empty]
        totals[non_empty] = np.add.reduceat(
            weights[self.codes], starts, dtype=np.float64
        )
        return totals

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of vocabulary entries containing a match for regex ``pattern``."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
