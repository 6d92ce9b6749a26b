"""Passage deduplication with a sliding window of sentences (based on Raffel et al., 2020).

Every window of a few consecutive sentences is hashed. Word n-grams selected by winnowing
(Schleimer et al., 2003) are hashed too, to catch passages that start or end mid-sentence. Spans
are grouped by hash across the corpus, and every occurrence after the first is removed from its
document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import (
    EncodedWords,
    to_bytes_and_offsets,
    polynomial_hashes,
    slice_text_batches,
)
from threadlens.llm.frames import (
    select_id_and_text,
    nest_columns,
    salted_lookup_join,
    stored,
    unnest_columns,
)
from threadlens.workspace import scratch_scope

# Sentence-ending punctuation at the end of a word, optionally followed by quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""

_SPANS_SCHEMA = "doc_id long, hash long, start int, end int, repeats_within boolean"
_DEDUPLICATED_TEXT_SCHEMA = (
    "text string, removed_spans array<struct<start int, end int>>"
)


@dataclass(frozen=True)
class SpanConfig:
    """Controls which sentence windows and word n-grams are selected as spans.

    A span covers ``sentences`` sentences. It is extended until it has ``min_words`` words, because
    a few very short sentences can repeat by chance. It ends early once it has ``enough_words``
    words, so that passages of one or two long sentences are also detected.

    Independently of sentence boundaries, winnowing selects the minimum-hash n-gram from every
    ``stride`` consecutive n-grams of ``enough_words`` words. Any duplicate of at least
    ``enough_words + stride - 1`` words is therefore detected wherever it starts, and fewer than
    ``stride`` of its words remain at either end.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    stride: int = 21

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                f"{self} needs 1 <= sentences and 1 <= min_words <= enough_words"
            )
        if self.stride < 1:
            raise ValueError(f"{self} needs 1 <= stride")

    def runs(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of the shortest spans from and to each sentence boundary."""
        n_bounds = len(bounds)
        indexes = np.arange(n_bounds)
        ends = self._reach(bounds)
        starts = n_bounds - 1 - self._reach(-bounds[::-1])[::-1]
        forward = ends < n_bounds
        backward = (starts >= 0) & (ends[np.maximum(starts, 0)] != indexes)
        start_indexes = np.append(indexes[forward], starts[backward])
        return (
            bounds[start_indexes],
            bounds[np.append(ends[forward], indexes[backward])],
        )

    def word_runs(self, hashes: np.ndarray, text_indexes: np.ndarray) -> np.ndarray:
        """Return the start offsets of winnowed n-grams, given each word's hash and text index."""
        lookahead = self.enough_words + self.stride - 2
        n_windows = len(hashes) - lookahead
        if n_windows <= 0:
            return np.empty(0, np.int64)
        starts = np.arange(n_windows + self.stride - 1)
        # Pack the offset into the low bits so the minimum key also gives its n-gram's start.
        offset_mask = (1 << 32) - 1
        keys = polynomial_hashes(hashes, starts, starts + self.enough_words).view(
            np.int64
        )
        keys = keys & ~offset_mask | starts
        min_keys = reduce(
            np.minimum, (keys[n : n + n_windows] for n in range(self.stride))
        )
        selected = (
            min_keys[text_indexes[:n_windows] == text_indexes[lookahead:]] & offset_mask
        )
        return selected[np.diff(selected, prepend=-1) > 0]

    def _reach(self, bounds: np.ndarray) -> np.ndarray:
        lower, upper = np.searchsorted(
            bounds, [bounds + self.min_words, bounds + self.enough_words]
        )
        return np.clip(np.arange(len(bounds)) + self.sentences, lower, upper)


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every word covered by a duplicate span from ``text``.

    Adds ``removed_spans``, the UTF-8 byte ranges removed from the original text. Whitespace is kept
    from whichever side of a removed range has more line breaks. A fully duplicated text becomes
    empty, and a text shorter than one span is never changed.

    Returns one row per input row. Null or empty texts and rows with a null id pass through
    unchanged. Rows with the same id are treated as one document and get the same result. An
    existing ``removed_spans`` column is overwritten; all other columns are preserved.
    """
    span = F.struct("start", "end")
    cuts = (
        find_repeated_spans(docs, config)
        .groupBy("doc_id")
        .agg(F.collect_set(span).alias("cuts"))
    )
    joined = nest_columns(docs, doc_id=F.col("doc_id")).join(cuts, "doc_id", "left")
    joined = joined.withColumn(
        "cut",
        F.arrow_udf(_remove_spans_from_texts, _DEDUPLICATED_TEXT_SCHEMA)(
            "row.text", "cuts"
        ),
    )
    return unnest_columns(
        joined, text=F.col("cut.text"), removed_spans=F.col("cut.removed_spans")
    )


def find_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for every occurrence of a span after the first.

    A sentence ends at terminal punctuation followed by whitespace, or at a line break. Spans are
    duplicates if their words have the same 64-bit hash, ignoring whitespace. The first occurrence
    is the earliest one in the document with the smallest id.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_spans(batch, config) for batch in slice_text_batches(batches))

    with scratch_scope() as retain:
        spans = stored(
            select_id_and_text(docs).dropna().mapInArrow(hash_spans, _SPANS_SCHEMA)
        )
        return retain(stored(_exclude_first_occurrences(spans)))


def _exclude_first_occurrences(spans: DataFrame) -> DataFrame:
    within_doc = spans.filter("repeats_within")
    candidates = spans.filter(~F.col("repeats_within"))
    hash_stats = candidates.groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("count")
    )
    duplicate_hashes = stored(hash_stats.filter(F.col("count") > 1))
    cross_doc = salted_lookup_join(
        candidates, duplicate_hashes.drop("count"), "hash", "doc_id", duplicate_hashes
    )
    cross_doc = cross_doc.filter(F.col("doc_id") > F.col("first"))
    return within_doc.unionByName(cross_doc.drop("first")).select(
        "doc_id", "start", "end"
    )


def _extract_spans(batch: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    words = EncodedWords.split(batch["text"])
    data, text_offsets = to_bytes_and_offsets(batch["text"])
    byte_starts, byte_ends = _word_byte_offsets(data, text_offsets)

    is_sentence_start = np.append(
        True, words.matching(SENTENCE_END_PATTERN)[words.codes]
    )
    is_sentence_start[words.offsets] = True
    is_sentence_start[
        np.searchsorted(byte_starts, np.flatnonzero(data == ord("\n")))
    ] = True
    starts, stops = config.runs(np.flatnonzero(is_sentence_start))
    text_indexes = words.owners()
    same_text = text_indexes[starts] == text_indexes[stops - 1]
    starts = starts[same_text]
    stops = stops[same_text]

    word_hashes = words.hashes()
    # Skip n-grams that are already sentence spans; a span listed twice would be its own duplicate.
    existing_starts = starts[stops - starts == config.enough_words]
    ngram_starts = np.setdiff1d(
        config.word_runs(word_hashes, text_indexes), existing_starts, assume_unique=True
    )
    starts = np.append(starts, ngram_starts)
    stops = np.append(stops, ngram_starts + config.enough_words)

    hashes = polynomial_hashes(word_hashes, starts, stops)
    order = np.lexsort((starts, hashes, text_indexes[starts]))
    starts = starts[order]
    stops = stops[order]
    hashes = hashes[order]
    span_rows = text_indexes[starts]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = (hashes[1:] == hashes[:-1]) & (span_rows[1:] == span_rows[:-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(span_rows),
            "hash": hashes.view(np.int64),
            "start": (byte_starts[starts] - text_offsets[span_rows]).astype(np.int32),
            "end": (byte_ends[stops - 1] - text_offsets[span_rows]).astype(np.int32),
            "repeats_within": is_duplicate,
        }
    )


def _word_byte_offsets(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words produced by ``EncodedWords.split``."""
    non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = non_space[1:] & non_space[:-1]
    mid_word[text_offsets] = False
    return (
        np.flatnonzero(non_space & ~mid_word[:-1]),
        np.flatnonzero(non_space & ~mid_word[1:]) + 1,
    )


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    cleaned = texts.cast(pa.binary()).to_pylist()
    removed = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(cuts.is_valid()):
        starts, ends = (
            field.to_numpy().tolist() for field in cuts[row].values.flatten()
        )
        cleaned[row], removed[row] = _remove_spans_from_text(
            cleaned[row], zip(starts, ends)
        )
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    columns = [pa.array(cleaned, pa.string()), pa.array(removed, span_type)]
    return pa.StructArray.from_arrays(columns, ["text", "removed_spans"])


def _remove_spans_from_text(
    text: bytes | None, cuts: Iterable[tuple[int, int]]
) -> tuple[bytes | None, list[tuple[int, int]]]:
    """Return the remaining text and the removed ranges, merging those with no word between them."""
    if text is None:
        return None, []
    merged: list[tuple[int, int]] = []
    for start, end in sorted(cuts):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))

    offsets = [0, *(offset for span in merged for offset in span), len(text)]
    parts: list[bytes] = []
    for segment in (text[start:end] for start, end in zip(offsets[::2], offsets[1::2])):
        if content := segment.strip():
            leading, _, trailing = segment.partition(content)
            if parts:
                leading = max(
                    parts.pop(), leading, key=lambda whitespace: whitespace.count(b"\n")
                )
            parts += [leading, content, trailing]
    return b"".join(parts).strip(), merged
