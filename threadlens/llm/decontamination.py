"""Detect exact and approximate matches of benchmark items in documents.

An item-sized sliding window at each word of a document is hashed with the random walks from
``edit_embedding`` and looked up in the items' LSH keys. Each candidate is verified by its exact
edit distance. Windows that share too few word n-grams with the items of their width to match any
of them are skipped before hashing. This prefilter is lossless and saves most of the work.

The benchmark is broadcast, so the corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import (
    GOLDEN_GAMMA,
    EncodedWords,
    concat_ranges,
    slice_text_batches,
)
from threadlens.llm.edit_embedding import WalkFamily, infix_distance
from threadlens.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    broadcast_with_code,
    stored,
)

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Window widths in words. Each item uses the widest that fits in it; longer items are split.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 48, 56, 64)
WINDOWS_PER_STEP = 2048
# Word n-gram sizes used to prefilter windows, most selective first.
NGRAM_SIZES = (3, 2)
BENCHMARK_BYTES_PER_SCAN = 8 << 20

_LEAKS_SCHEMA = "doc_id long, item_id long, edits long, item_words long"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and target recall for benchmark leak detection.

    An item leaks if a span of a document differs from it by at most ``max_edit_share`` of its
    words, counting insertions, deletions and substitutions. Words are case-insensitive runs of
    letters and digits. Items shorter than ``min_words`` are ignored because they match by chance.
    Exact matches are always found; matches at the edit limit are found with probability ``recall``.
    """

    max_edit_share: float = 0.2
    min_words: int = 5
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share <= 0.3
            and 0 < self.recall < 1
            and self.min_words > 0
        ):
            raise ValueError(
                f"{self} needs an edit share up to 0.3, a recall below 1 and a word"
            )

    def allowed_edits(self, num_words: int) -> int:
        return math.floor(round(num_words * self.max_edit_share, 6))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The result has ``doc_id``, ``item_id``, ``edits`` (minimum edit distance) and ``item_words``
    (item word count). Texts are searched in full. The benchmark is broadcast in blocks of about
    ``bytes_per_scan``, with one corpus scan per block.

    Null and empty texts on either side never match. Duplicate rows count once, distinct items with
    the same text are each reported, and null ids are preserved. If either input is empty, so is
    the result. Other columns are ignored.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / bytes_per_scan)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_leaks = [
        _scan(
            select_id_and_text(docs),
            _BenchmarkIndex(items.filter(block_id == i).toArrow(), config),
        )
        for i in range(num_blocks)
    ]
    leaks = reduce(DataFrame.unionByName, block_leaks).groupBy(
        "doc_id", "item_id", "item_words"
    )
    return leaks.agg(F.min("edits").alias("edits")).select(*block_leaks[0].columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns.

    Rows with the same id are kept or dropped together. Null ids are treated as equal.
    """
    contaminated_ids = find_leaks(docs, benchmark, config).select(
        F.col("doc_id").alias("leaking")
    )
    contaminated_ids = broadcast_if_small(contaminated_ids)
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["leaking"]),
        "left_anti",
    )


def _scan(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast_with_code(texts.sparkSession, index)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(broadcast_index.value.leaks, slice_text_batches(batches))

    try:
        return stored(texts.mapInArrow(search_batches, _LEAKS_SCHEMA))
    finally:
        broadcast_index.unpersist()


class _BenchmarkIndex:
    """Index of one benchmark block: its word hashes and an LSH table per window width.

    ``holders`` maps each hashed word n-gram to a bitmask of the tables whose parts contain it.
    """

    def __init__(self, items: pa.Table, config: DecontaminationConfig) -> None:
        words = EncodedWords.split(items["text"].combine_chunks()).folded(
            NON_WORD_PATTERN
        )
        self.rule = config
        self.item_ids = items["item_id"].combine_chunks()
        self.symbols = words.hashes()
        self.offsets = words.offsets
        self.sizes = words.counts()
        parts_by_width = defaultdict(list)
        for item in np.flatnonzero(self.sizes >= config.min_words):
            num_parts = math.ceil(self.sizes[item] / WINDOW_WIDTHS[-1])
            for start, stop in pairwise(
                np.arange(num_parts + 1) * self.sizes[item] // num_parts
            ):
                width = max(width for width in WINDOW_WIDTHS if width <= stop - start)
                parts_by_width[width].append((item, start))
        self.tables = [
            _KeyTable(self, width, parts) for width, parts in parts_by_width.items()
        ]

        self.slot_bits = min(len(self.symbols).bit_length() + 5, 23)
        self.holders = np.zeros(1 << self.slot_bits, np.uint32)
        for ngram_size in NGRAM_SIZES:
            slots = self._run_slots(self.symbols, ngram_size)
            for bit, table in enumerate(self.tables):
                part_starts = self.offsets[table.items] + table.starts
                ngram_starts = part_starts[:, None] + np.arange(
                    table.width - ngram_size + 1
                )
                self.holders[slots[ngram_starts]] |= 1 << bit

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = EncodedWords.split(batch["text"]).folded(NON_WORD_PATTERN)
        symbols, matches = words.hashes(), []
        for row, item, segment in self._candidates(words, symbols):
            size = int(self.sizes[item])
            text = symbols[words.offsets[row] : words.offsets[row + 1]]
            context = text[
                max(segment * size - size // 2, 0) : (segment + 2) * size + size // 2
            ]
            pattern = self.symbols[self.offsets[item] : self.offsets[item + 1]]
            edits = infix_distance(pattern.tolist(), context.tolist())
            if edits <= self.rule.allowed_edits(size):
                matches.append((row, item, edits))
        rows, items, edits = np.array(matches, np.int64).reshape(-1, 3).T
        columns = [
            batch["doc_id"].take(rows),
            self.item_ids.take(items),
            edits,
            self.sizes[items],
        ]
        return pa.record_batch(columns, ["doc_id", "item_id", "edits", "item_words"])

    def _candidates(
        self, words: EncodedWords, symbols: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (row, item, segment) indices of item-sized segments where a match may start."""
        row_indices = words.owners()
        table_masks = [
            self.holders[self._run_slots(symbols, size)] for size in NGRAM_SIZES
        ]
        ngram_hits = [
            (np.flatnonzero(masks), masks[masks > 0]) for masks in table_masks
        ]
        candidates = set()
        for bit, table in enumerate(self.tables):
            shared_ngrams = [
                positions[masks & 1 << bit > 0] for positions, masks in ngram_hits
            ]
            window_starts = table.promising_starts(shared_ngrams, len(symbols))
            for i in range(0, len(window_starts), WINDOWS_PER_STEP):
                starts, parts = table.hits(
                    symbols, window_starts[i : i + WINDOWS_PER_STEP]
                )
                rows = row_indices[starts]
                items = table.items[parts]
                segments = (
                    starts - words.offsets[rows] - table.starts[parts]
                ) // self.sizes[items]
                candidates.update(zip(rows.tolist(), items.tolist(), segments.tolist()))
        return candidates

    def _run_slots(self, symbols: np.ndarray, ngram_size: int) -> np.ndarray:
        ngram_hashes = symbols
        for step in range(1, ngram_size):
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + symbols[step:]
        return (ngram_hashes >> np.uint64(64 - self.slot_bits)).view(np.int64)


class _KeyTable:
    """Sorted LSH keys for all item parts of one window width.

    By the pigeonhole principle, at least one part of an item has at most its share of the edits.
    """

    def __init__(
        self, index: _BenchmarkIndex, width: int, parts: Sequence[tuple[int, int]]
    ) -> None:
        self.items, self.starts = np.array(parts).T
        max_part_length = min(
            (w - 1 for w in WINDOW_WIDTHS if w > width), default=width
        )
        self.width = width
        self.edits = index.rule.allowed_edits(max_part_length)
        self.walks = WalkFamily.calibrated(
            width, self.edits, index.rule.recall, index.rule.seed
        )
        keys = self._keys(index.symbols, index.offsets[self.items] + self.starts)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.parts = (order // keys.shape[1]).astype(np.int32)

    def promising_starts(
        self, shared_ngrams: Sequence[np.ndarray], num_words: int
    ) -> np.ndarray:
        """Return the start offsets of windows with enough shared n-grams to be a match.

        ``shared_ngrams`` holds sorted positions per n-gram size. An edit changes at most n n-grams.
        """
        starts = None
        for ngram_size, positions in zip(NGRAM_SIZES, shared_ngrams):
            num_ngrams = self.width - ngram_size + 1
            if (min_shared := num_ngrams - ngram_size * self.edits) <= 0:
                continue
            if starts is None:
                # Emit each window once, for the first shared n-gram it contains.
                ends = positions[min_shared - 1 :]
                min_starts = (
                    np.maximum(ends - num_ngrams, np.append(-1, positions)[: len(ends)])
                    + 1
                )
                starts = concat_ranges(
                    min_starts, np.maximum(positions[: len(ends)] - min_starts + 1, 0)
                )
            else:
                left, right = np.searchsorted(positions, [starts, starts + num_ngrams])
                starts = starts[right - left >= min_shared]
        return np.arange(num_words) if starts is None else starts

    def hits(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start offset and part index for each LSH key match."""
        keys = self._keys(symbols, starts)
        key_starts = np.searchsorted(self.keys, keys)
        is_match = self.keys.take(key_starts, mode="clip") == keys
        counts = (
            np.searchsorted(self.keys, keys[is_match], side="right")
            - key_starts[is_match]
        )
        window_indices = np.repeat(np.nonzero(is_match)[0], counts)
        return (
            starts[window_indices],
            self.parts[concat_ranges(key_starts[is_match], counts)],
        )

    def _keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.walks.keys(
            symbols.take(starts[:, None] + np.arange(self.width), mode="clip")
        )
