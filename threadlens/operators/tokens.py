"""Text cleaning steps that operate on DataFrames with one row per token.

Dictionaries are joined without an explicit broadcast, so they can be any size. If they are
materialised, adaptive query execution broadcasts the small ones and splits the skewed partitions
that frequent words cause when joining the large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions import text as T

# Tokens outside this length range are dropped before any other processing.
MIN_TOKEN_LENGTH, MAX_TOKEN_LENGTH = 2, 12
# Word statistics and topic models also exclude shorter words and the article "the".
MIN_TERM_LENGTH, ARTICLE = 3, "the"


def split_sentences(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return one row per sentence: ``keys``, a one-based ``sentence_no`` and ``sentence``."""
    exploded = df.select(
        *keys, F.posexplode(T.sentences(F.col(text_col))).alias("place", "sentence")
    )
    return exploded.select(*keys, (F.col("place") + 1).alias("sentence_no"), "sentence")


def tokenize(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    min_length: int = MIN_TOKEN_LENGTH,
    max_length: int = MAX_TOKEN_LENGTH,
) -> DataFrame:
    """Return one row per token of allowed length: ``keys``, ``token_no``, ``token`` and ``word``.

    ``word`` starts as the lower-case token and is the column that later steps transform.
    """
    exploded = df.select(
        *keys, F.posexplode(T.tokens(F.col(text_col))).alias("place", "token")
    )
    return exploded.filter(F.length("token").between(min_length, max_length)).select(
        *keys,
        (F.col("place") + 1).alias("token_no"),
        "token",
        T.lower_case(F.col("token")).alias("word"),
    )


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    return tokens.join(stop_words, "word", "left_anti").select(*tokens.columns)


def deduplicate_lemmas(lemmas: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest lemma for each form."""
    return lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemmatize(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace known forms with their lemmas, non-recursively. ``lemmas`` must be unique by form."""
    joined = tokens.join(lemmas.withColumnRenamed("form", "word"), "word", "left")
    return joined.withColumn("word", F.coalesce("lemma", "word")).select(
        *tokens.columns
    )


def normalize(tokens: DataFrame) -> DataFrame:
    """Strip non-letter characters and drop words that become empty."""
    return tokens.withColumn("word", T.letters_only(F.col("word"))).filter(
        F.col("word") != ""
    )


def to_words(tokens: DataFrame, stop_words: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Run the first cleaning pass: remove stop words, lemmatise and normalise.

    Stop words are removed again after lemmatising, because a lemma can be a stop word.
    """
    lemmatized = lemmatize(remove_stop_words(tokens, stop_words), lemmas)
    return normalize(remove_stop_words(lemmatized, stop_words))


def to_terms(words: DataFrame, stop_words: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Run the second cleaning pass, which handles forms and stop words exposed by normalising."""
    long_words = words.filter(
        (F.length("word") >= MIN_TERM_LENGTH) & (F.col("word") != ARTICLE)
    )
    return remove_stop_words(lemmatize(long_words, lemmas), stop_words)


def collect_words(tokens: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Collect each text's words into an ordered array. Group size is bounded by text length."""
    sorted_tokens = F.array_sort(F.collect_list(F.struct("token_no", "word")))
    return tokens.groupBy(*keys).agg(sorted_tokens["word"].alias(output_col))


def sum_lexicon_weights(
    words: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Sum lexicon weights into ``tone`` for each text with at least one word in the lexicon."""
    return words.join(lexicon, "word").groupBy(*keys).agg(F.sum("weight").alias("tone"))
