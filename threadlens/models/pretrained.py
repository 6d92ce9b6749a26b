"""Pretrained sentence encoder and sentiment network, with weights loaded from tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.matrices import to_lists, to_matrix
from threadlens.functions.numbers import is_finite, is_finite_vector, vector_sum
from threadlens.functions.sentiment import CLASSES
from threadlens.functions.text import bigrams
from threadlens.operators.joins import lookup_join
from threadlens.workspace import materialize

VECTOR_SIZE = 64
# An n-gram and its embedding take about 600 bytes.
MAX_BROADCAST_NGRAMS = 100_000

_EMPTY_NGRAM = ""


@dataclass(frozen=True)
class PretrainedSentiment:
    """Sentiment model with an n-gram embedding table and one hidden layer.

    The ``encoder`` table maps each ``gram`` to its ``vector`` and can be arbitrarily large.
    """

    encoder: DataFrame
    biases: np.ndarray
    in_weights: np.ndarray
    out_weights: np.ndarray

    @classmethod
    def load(
        cls, encoder_df: DataFrame, units_df: DataFrame, size: int = VECTOR_SIZE
    ) -> PretrainedSentiment:
        """Load the weights, dropping rows with missing or non-finite values.

        The hidden layer is collected and sent to the tasks. Its size depends only on the model,
        not on the data volume.
        """
        valid_ngrams_df = encoder_df.filter(
            is_finite_vector(F.col("vector"), size) & (F.col("gram") != _EMPTY_NGRAM)
        )
        valid_units_df = units_df.filter(
            is_finite(F.col("bias"))
            & is_finite_vector(F.col("in_weights"), size)
            & is_finite_vector(F.col("out_weights"), len(CLASSES))
        )
        layer = valid_units_df.toArrow().sort_by("unit_id").to_pydict()
        return cls(
            materialize(valid_ngrams_df.select("gram", "vector")),
            np.array(layer["bias"]),
            np.reshape(layer["in_weights"], (-1, size)).T,
            np.reshape(layer["out_weights"], (-1, len(CLASSES))),
        )

    def probabilities(
        self,
        texts_df: DataFrame,
        keys: Sequence[str],
        max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    ) -> DataFrame:
        """Return each text's unique ``keys`` and the class ``probs`` predicted from its ``words``.

        A text is encoded as the L2-normalised sum of its unigram and bigram embeddings. If the sum
        is zero (e.g. all words are out of vocabulary), the text is neutral with probability 1.
        """
        ngram = F.explode_outer(F.concat("words", bigrams(F.col("words")))).alias(
            "gram"
        )
        ngrams_df = texts_df.select(*keys, ngram).fillna(_EMPTY_NGRAM, "gram")
        embedded_df = lookup_join(
            ngrams_df, self.encoder, "gram", keys, max_broadcast_ngrams, "left"
        )
        sums_df = embedded_df.groupBy(*keys).agg(
            vector_sum("vector", len(self.in_weights)).alias("total")
        )
        return sums_df.select(*keys, self._network(F.col("total")).alias("probs"))

    def _network(self, embedding_sum: Column) -> Column:
        biases = self.biases
        in_weights = self.in_weights
        out_weights = self.out_weights
        neutral_probs = np.array(CLASSES) == "neutral"

        @F.arrow_udf("array<double>")
        def predict_probabilities(embedding_sums: pa.Array) -> pa.Array:
            vectors = np.nan_to_num(to_matrix(embedding_sums))
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            hidden = np.maximum(
                vectors / np.where(norms, norms, 1) @ in_weights + biases, 0
            )
            logits = hidden @ out_weights
            probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            return to_lists(np.where(norms, probs, neutral_probs))

        return predict_probabilities(embedding_sum)
