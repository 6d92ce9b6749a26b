"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams at the highest order that has any, backing off to
unigrams. A known word or n-gram that is missing from a language gets a fixed, very low frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.batches import (
    EncodedWords,
    to_bytes_and_offsets,
    concat_ranges,
    polynomial_hashes,
    slice_text_batches,
)
from threadlens.llm.frames import select_id_and_text, broadcast_with_code, stored

UNDETERMINED = "und"
UNSEEN_FREQUENCY = 1e-8
LETTER_PATTERN = r"\p{L}"
NON_WORD_PATTERN = r"[^\p{L}\p{M}]+"
WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature weights, stored as log-frequency gains over an unseen feature.

    ``gains`` has the columns ``lang``, ``order``, ``feature`` and ``gain``. ``order`` is the
    n-gram length, or ``WHOLE_WORD_ORDER`` for whole words.
    """

    gains: pa.Table
    max_order: int

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        max_order: int = 5,
        max_training_rows: int = 20_000,
        max_training_bytes: int = 16 << 20,
    ) -> LanguageModel:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        The model is broadcast, so it is trained on a sample of whole texts capped by
        ``max_training_rows`` and ``max_training_bytes``; it has at most ``max_order + 1`` entries
        per sampled byte. Sampling is based on a hash of the text, is balanced across languages as
        far as the data allows, and deduplicates texts.
        """
        sample = _sample_training_data(
            labelled_docs, max_training_rows, max_training_bytes
        )
        word_counts = sample.mapInArrow(
            _count_words, "lang string, feature string, count long"
        )
        word_counts = stored(
            word_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
        )
        counts = word_counts.withColumn("order", F.lit(WHOLE_WORD_ORDER)).unionByName(
            _count_ngrams(word_counts, max_order)
        )
        frequency = F.col("count") / F.sum("count").over(
            Window.partitionBy("lang", "order")
        )
        gain = F.log(frequency) - math.log(UNSEEN_FREQUENCY)
        gains = counts.select("lang", "order", "feature", gain.alias("gain"))
        return cls(gains.toArrow(), max_order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

        The score is the language's posterior probability under a uniform prior. Ties, such as for
        text in an unseen script, go to the first language by name. Null texts, texts without
        letters, and all texts if the model has no languages get ``und`` and a score of 0. Each
        input row produces one output row, including duplicates and rows with a null id. Other
        columns are ignored.
        """
        broadcast_scorer = broadcast_with_code(docs.sparkSession, _Scorer(self))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                columns = [
                    batch["doc_id"],
                    *broadcast_scorer.value.predict(batch["text"]),
                ]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

        return select_id_and_text(docs).mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )


class _Scorer:
    """A model as flat arrays: sorted feature hashes and per-language gains by feature id."""

    def __init__(self, model: LanguageModel) -> None:
        gains = model.gains
        keys = _keys(gains["feature"].combine_chunks(), gains["order"].to_numpy())
        self.keys, feature_ids = np.unique(keys, return_inverse=True)
        self.max_order = model.max_order
        self.languages = {}
        for lang in sorted(gains["lang"].unique().to_pylist()):
            lang_mask = pc.equal(gains["lang"], lang).to_numpy()
            self.languages[lang] = (
                feature_ids[lang_mask],
                gains["gain"].to_numpy()[lang_mask],
            )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))
        words = EncodedWords.split(texts).folded(NON_WORD_PATTERN)
        word_ids, feature_ids = map(
            np.concatenate, zip(*self._evidence(words.vocabulary))
        )
        counts = np.bincount(word_ids, minlength=len(words.vocabulary))

        scores = np.empty((len(self.languages), len(texts)))
        for row, (lang_feature_ids, gains) in enumerate(self.languages.values()):
            weights = np.bincount(lang_feature_ids, gains, len(self.keys))
            word_scores = np.bincount(
                word_ids, weights[feature_ids], len(counts)
            ) / np.maximum(counts, 1)
            scores[row] = words.totals(word_scores)
        has_letters = words.totals(words.matching(LETTER_PATTERN)) > 0
        best_lang = np.array(list(self.languages), object)[scores.argmax(axis=0)]
        probability = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return pa.array(np.where(has_letters, best_lang, UNDETERMINED)), pa.array(
            probability * has_letters
        )

    def _evidence(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and their matching feature ids for each backoff order."""
        unscored = np.arange(len(words))
        for order in (WHOLE_WORD_ORDER, *range(self.max_order, 0, -1)):
            word_indices, keys = _extract_features(words.take(unscored), order)
            feature_ids = np.searchsorted(self.keys, keys)
            is_known = self.keys.take(feature_ids, mode="clip") == keys
            yield unscored[word_indices[is_known]], feature_ids[is_known]
            unscored = np.delete(unscored, word_indices[is_known])


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash key of each feature of the given order in ``words``."""
    if order == WHOLE_WORD_ORDER:
        return np.arange(len(words)), _keys(words, order)
    padding = pa.scalar(" " if order > 1 else "", words.type)
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(padding, padding, words)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_boundaries = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_boundaries) - order + 1, 0)
    ngram_starts = concat_ranges(word_boundaries[:-1], counts)
    hashes = polynomial_hashes(
        data, char_offsets[ngram_starts], char_offsets[ngram_starts + order]
    )
    return np.repeat(np.arange(len(words)), counts), hashes + np.uint64(order)


def _keys(features: pa.Array, orders: np.ndarray | int) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(features)
    return polynomial_hashes(data, offsets[:-1], offsets[1:]) + np.uint64(orders)


def _sample_training_data(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    size = F.octet_length("text")
    docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    docs = docs.filter(size <= max_bytes).select(F.col("lang").cast("string"), "text")
    docs = docs.withColumn("key", F.xxhash64("lang", "text"))
    keys = stored(docs.select("key", "lang", size.alias("size")).distinct())

    lang_counts = keys.groupBy("lang").count().orderBy("count", "lang").limit(max_rows)
    rank_in_language = (F.col("key") / 2.0**64 + 0.5) * F.col("count")
    ranked = keys.join(F.broadcast(lang_counts), "lang").withColumn(
        "turn", rank_in_language
    )
    ranked = ranked.orderBy("turn", "key").limit(max_rows)
    ranked = ranked.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("turn", "key"))
    )
    sampled_keys = ranked.filter(F.col("so_far") <= max_bytes).select("key")
    return docs.join(F.broadcast(sampled_keys), "key", "left_semi").dropDuplicates(
        ["key"]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = EncodedWords.split(batch["text"]).folded(NON_WORD_PATTERN)
        columns = [
            batch["lang"].take(words.owners()),
            words.vocabulary.take(words.codes),
        ]
        grouped = pa.table(columns, ["lang", "feature"]).group_by(
            ["lang", "feature"], False
        )
        counts = grouped.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _count_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Count character n-grams, padding words with a space on each side for orders above 1."""
    order, word = F.col("order"), F.col("feature")
    padded = F.when(order > 1, F.concat(F.lit(" "), word, F.lit(" "))).otherwise(word)
    ngrams = F.regexp_extract_all(padded, F.format_string("(?=(.{%d}))", order))
    word_orders = word_counts.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(max_order)))
    )
    exploded = word_orders.select(
        "lang", "order", "count", F.explode(ngrams).alias("feature")
    )
    return exploded.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )
