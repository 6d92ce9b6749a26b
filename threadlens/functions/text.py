"""Column expressions for text and word arrays."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match whitespace-separated tokens through the first ending in ".", "!" or "?", or the last token.
_SENTENCE_PATTERN = r"(?U)(?:\S++(?<![.!?])\s++(?=\S))*+\S++"
# Match a run of non-whitespace characters from its first to its last letter or digit.
_TOKEN_PATTERN = r"(?U)[\p{L}\p{Nd}](?:\S*[\p{L}\p{Nd}])?"


def sentences(text: Column) -> Column:
    """Split text into trimmed sentences, without special-casing abbreviations or line breaks."""
    return F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Tokenize on Unicode whitespace, stripping each token's leading and trailing punctuation."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def lower_case(text: Column) -> Column:
    """Lowercase per character; ``lower`` alone is context-sensitive for sigma and dotted I."""
    return F.lower(F.translate(text, "Σİ", "σi"))


def letters_only(text: Column) -> Column:
    return F.regexp_replace(text, r"\P{L}+", "")


def keyword_flag(text: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if any keyword is a substring of ``text``, ignoring ASCII case; 0 if not or null."""
    if not keywords:
        return F.lit(0)
    return F.when(text.rlike("(?i)" + "|".join(map(re.escape, keywords))), 1).otherwise(
        0
    )


def concat_non_empty(*texts: Column) -> Column:
    """Concatenate non-null, non-empty strings with spaces. Return null if there are none."""
    empty = F.lit("")
    return F.nullif(F.concat_ws(" ", *(F.nullif(text, empty) for text in texts)), empty)


def split_words(cleaned_text: Column) -> Column:
    """Split cleaned text, which is delimited by single spaces, into words."""
    return F.when(cleaned_text == "", F.array()).otherwise(F.split(cleaned_text, " "))


def bigrams(words: Column) -> Column:
    """Return each pair of adjacent words joined by a space, in order."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda next_word, i: F.concat_ws(" ", words[i], next_word)
    )
