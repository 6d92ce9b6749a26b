"""Language-agnostic text features that distinguish prose from spam, menus and noise."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.batches import (
    GOLDEN_GAMMA,
    EncodedWords,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

FEATURES = (
    "words",
    "word_length",
    "short_words",
    "upper_case_words",
    "capitalised_words",
    "words_without_letters",
    "digits",
    "symbols",
    "sentence_marks",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_trigrams",
    "words_per_line",
    "distinct_lines",
    "closed_lines",
)

_SENTENCE_MARKS = ".!?"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS + ",;:'\"-()")))
_TEXT_INDEX_SHIFT = np.uint64(40)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Most are ratios; all are 0 if there are no words."""
    words = EncodedWords.split(texts)
    lines = EncodedWords.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    n_words = np.maximum(words.counts(), 1)
    n_lines = np.maximum(lines.counts(), 1)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_chars = np.maximum(words.totals(lengths), 1)

    def word_ratio(mask: pa.Array | np.ndarray) -> np.ndarray:
        return words.totals(np.asarray(mask)) / n_words

    def char_ratio(charset: str) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(words.vocabulary)
        in_charset = np.isin(np.arange(256), list(charset.encode()))
        return (
            words.totals(np.diff(lengths_to_offsets(in_charset[data])[offsets]))
            / n_chars
        )

    text_indexes = words.owners()
    codes = words.codes.astype(np.uint64)
    distinct_words, max_word_counts = _distinct_and_max_counts(
        text_indexes, codes, len(texts)
    )
    repeated_word_rows = text_indexes[1:][
        (codes[1:] == codes[:-1]) & (text_indexes[1:] == text_indexes[:-1])
    ]
    same_text = text_indexes[2:] == text_indexes[:-2]
    trigrams = ((codes[:-2] * GOLDEN_GAMMA + codes[1:-1]) * GOLDEN_GAMMA + codes[2:])[
        same_text
    ]
    distinct_trigrams, _ = _distinct_and_max_counts(
        text_indexes[2:][same_text], trigrams, len(texts)
    )
    distinct_lines, _ = _distinct_and_max_counts(
        lines.owners(), lines.codes.astype(np.uint64), len(texts)
    )
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    ends_sentence = np.asarray(pc.is_in(last_chars, pa.array(list(_SENTENCE_MARKS))))

    features = {
        "words": words.counts(),
        "word_length": n_chars / n_words,
        "short_words": word_ratio(lengths <= 3),
        "upper_case_words": word_ratio(pc.utf8_is_upper(words.vocabulary)),
        "capitalised_words": word_ratio(pc.utf8_is_title(words.vocabulary)),
        "words_without_letters": word_ratio(~words.matching(r"\p{L}")),
        "digits": char_ratio(string.digits),
        "symbols": char_ratio(_SYMBOLS),
        "sentence_marks": char_ratio(_SENTENCE_MARKS),
        "distinct_words": distinct_words / n_words,
        "commonest_word": max_word_counts / n_words,
        "doubled_words": np.bincount(repeated_word_rows, minlength=len(texts))
        / n_words,
        "distinct_trigrams": np.maximum(distinct_trigrams, 1)
        / np.maximum(n_words - 2, 1),
        "words_per_line": n_words / n_lines,
        "distinct_lines": distinct_lines / n_lines,
        "closed_lines": lines.totals(ends_sentence) / n_lines,
    }
    return np.column_stack([features[name] * (words.counts() > 0) for name in FEATURES])


def _distinct_and_max_counts(
    text_indexes: np.ndarray, items: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and the count of its most frequent item."""
    keys = text_indexes.astype(np.uint64) << _TEXT_INDEX_SHIFT | items % (
        np.uint64(1) << _TEXT_INDEX_SHIFT
    )
    distinct_keys, counts = np.unique(keys, return_counts=True)
    key_text_indexes = (distinct_keys >> _TEXT_INDEX_SHIFT).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, key_text_indexes, counts)
    return np.bincount(key_text_indexes, minlength=n_texts), max_counts
