"""Binary presence features over a fixed-size vocabulary of unigrams and bigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import bigrams
from threadlens.sources.tables import create_local_dataframe

VOCABULARY_SIZE = 6000
UNKNOWN_NGRAM = "[UNK]"


@dataclass(frozen=True)
class NgramVocabulary:
    """N-grams and their training counts by feature index. Index 0 is for out-of-vocabulary n-grams."""

    grams: tuple[str, ...]
    counts: tuple[int, ...]

    @classmethod
    def fit(
        cls, texts_df: DataFrame, words_col: str, n_slots: int = VOCABULARY_SIZE
    ) -> NgramVocabulary:
        """Build a vocabulary of the most frequent n-grams, breaking ties lexicographically."""
        ngrams_df = texts_df.select(
            F.explode(F.concat(words_col, bigrams(F.col(words_col)))).alias("gram")
        )
        top_ngrams_df = (
            ngrams_df.groupBy("gram")
            .count()
            .orderBy(F.desc("count"), "gram")
            .limit(n_slots - 1)
        )
        total_count = texts_df.agg(
            F.sum(F.greatest(2 * F.size(words_col) - 1, F.lit(0)))
        ).scalar()
        rows = top_ngrams_df.withColumn("n_grams", total_count).collect()
        counts = [row["count"] for row in rows]
        unknown_count = rows[0].n_grams - sum(counts) if rows else 0
        return cls(
            (UNKNOWN_NGRAM, *(row.gram for row in rows)), (unknown_count, *counts)
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> NgramVocabulary:
        """Restore a vocabulary from the output of ``to_table``."""
        rows = sorted(df.select("slot", "gram", "n_occurrences").collect())
        return cls(
            tuple(row.gram for row in rows), tuple(row.n_occurrences for row in rows)
        )

    def __len__(self) -> int:
        return len(self.grams)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self)), self.grams, self.counts)
        return create_local_dataframe(
            spark, rows, "slot int, gram string, n_occurrences bigint"
        )

    def features(self, words: Column) -> Column:
        """Return a sparse vector with a 1 at the index of every n-gram in the text."""
        vocabulary = pa.array(self.grams)
        n_features = len(self)

        @F.arrow_udf(VectorUDT())
        def gram_presence(word_lists: pa.Array) -> pa.Array:
            n_texts = len(word_lists)
            ngrams, text_indices = _extract_ngrams(word_lists)
            feature_indices = pc.index_in(ngrams, vocabulary).fill_null(0).to_numpy()
            flat_indices = np.sort(text_indices * n_features + feature_indices)
            flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
            offsets = np.searchsorted(flat_indices, np.arange(n_texts + 1) * n_features)
            sparse_vectors = {
                "type": np.zeros(n_texts, np.int8),
                "size": np.full(n_texts, n_features, np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, (flat_indices % n_features).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, np.ones(len(flat_indices))),
            }
            return pa.record_batch(sparse_vectors).to_struct_array()

        return gram_presence(words)


def get_active_indices(features: Column) -> Column:
    """Return the nonzero indices of an ``NgramVocabulary.features`` vector, in ascending order."""
    return F.unwrap_udt(features)["indices"]


def _extract_ngrams(word_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all unigrams and bigrams in a batch, with the index of each one's source text."""
    words = word_lists.flatten()
    text_indices = word_lists.value_parent_indices().to_numpy()
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    word_pairs = pc.binary_join_element_wise(
        words.take(bigram_starts), words.take(bigram_starts + 1), " "
    )
    return pa.concat_arrays([words, word_pairs]), np.concatenate(
        [text_indices, text_indices[bigram_starts]]
    )
