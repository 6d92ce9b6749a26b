"""Skip-gram word vectors (Mikolov et al., 2013), trained on a table of co-occurrence counts.

The model predicts that term ``c`` appears in the context of term ``t`` with a probability
proportional to its frequency times ``exp(v[t] . v[c])``. A Gaussian approximation of the context
vectors replaces negative sampling and gives a closed-form optimum: the term's mean context vector
minus the global mean, times the inverse covariance. Each epoch moves every vector towards that
target using one join and one aggregation. Vectors are L2-normalised so that a few rare words that
only co-occur with each other cannot dominate a dimension.

Vectors are stored one row per term. Only their mean and covariance are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import lookup_join
from threadlens.operators.terms import count_occurrences
from threadlens.workspace import materialize, drop_materialized

# Fraction of the distance to its closed-form target that a vector moves per epoch.
STEP_SIZE = 0.8
# Keeps the covariance invertible when there are fewer terms than dimensions.
_RIDGE = 1e-3


@dataclass(frozen=True)
class WordVectors:
    """Training state of a word vector model.

    ``pairs`` holds the co-occurrence ``weight`` of each ``term`` and ``context``. ``table`` holds
    each term's ``n_occurrences``, total weight and vector components ``v1`` to ``v<size>``.
    """

    pairs: DataFrame
    table: DataFrame
    size: int

    @classmethod
    def untrained(
        cls, texts_df: DataFrame, size: int = 3, window: int = 5, seed: int = 1
    ) -> WordVectors:
        """Count co-occurrences and initialise the vectors randomly.

        ``texts_df`` should be materialised and have ``terms`` and ``copies`` columns.
        """
        pairs_df = materialize(count_cooccurrences(texts_df, window))
        agg_exprs = F.sum("weight").alias("weight"), F.count("*").alias("count")
        terms_df = count_occurrences(texts_df).join(
            pairs_df.groupBy("term").agg(*agg_exprs), "term", "left"
        )
        initial_vector = {
            name: F.xxhash64("term", F.lit(name), F.lit(seed)) / 2.0**63
            for name in _vector_column_names(size)
        }
        return cls(
            pairs_df,
            materialize(terms_df.withColumns(_l2_normalize(initial_vector))),
            size,
        )

    def train(self, epochs: int) -> WordVectors:
        """Return the model after training on all pairs for ``epochs`` more epochs."""
        model = self
        for _ in range(epochs):
            previous = model
            model = replace(model, table=materialize(model._after_epoch()))
            if previous is not self:
                drop_materialized(previous.table)
        return model

    def vectors(self, drop_top: int = 0) -> DataFrame:
        """Return ``term``, ``n_occurrences`` and ``vector`` for each term.

        The ``drop_top`` most frequent terms are excluded.
        """
        top_terms_df = (
            self.table.orderBy(F.desc("n_occurrences"), "term")
            .limit(drop_top)
            .select("term")
        )
        filtered_df = self.table.join(F.broadcast(top_terms_df), "term", "left_anti")
        return filtered_df.select(
            "term",
            "n_occurrences",
            F.array(*_vector_column_names(self.size)).alias("vector"),
        )

    def _after_epoch(self) -> DataFrame:
        vector_cols, (mean, covariance) = (
            _vector_column_names(self.size),
            self._moments(),
        )
        contexts_df = self.table.select(
            F.col("term").alias("context"), "count", *vector_cols
        )
        contexts_by_term = lookup_join(
            self.pairs, contexts_df, "context", ["term"]
        ).groupBy("term")
        centred_sums = (
            F.sum(F.col("weight") * (F.col(name) - col_mean))
            for name, col_mean in zip(vector_cols, mean)
        )
        df = self.table.join(
            contexts_by_term.agg(F.array(*centred_sums).alias("excess")), "term", "left"
        )

        target_vector = {
            f"best_{name}": sum(
                F.col("excess")[i] * factor for i, factor in enumerate(precision_row)
            )
            for name, precision_row in zip(
                vector_cols, np.linalg.inv(covariance).tolist()
            )
        }
        updated_vector = {
            name: (1 - STEP_SIZE) * F.col(name)
            + STEP_SIZE * F.coalesce(f"best_{name}", name)
            for name in vector_cols
        }
        df = df.withColumns(_l2_normalize(target_vector)).withColumns(
            _l2_normalize(updated_vector)
        )
        return df.select(*self.table.columns)

    def _moments(self) -> tuple[list[float], np.ndarray]:
        """Return the weighted mean and ridge-regularised covariance of the context vectors."""
        components = list(map(F.col, _vector_column_names(self.size)))
        weight = F.col("weight")

        def weighted_mean(value: Column) -> Column:
            return F.coalesce(F.sum(weight * value) / F.sum(weight), F.lit(0.0))

        product_means = (weighted_mean(x * y) for x in components for y in components)
        mean, second_moments = self.table.agg(
            F.array(*map(weighted_mean, components)), F.array(*product_means)
        ).first()
        covariance = np.reshape(second_moments, (self.size, self.size)) - np.outer(
            mean, mean
        )
        return mean, covariance + _RIDGE * np.eye(self.size)


def count_cooccurrences(texts_df: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences (``weight``) of each ``term`` and ``context`` within ``window`` tokens.

    Self-pairs are excluded.
    """
    tokens_df = texts_df.select(
        "copies", "terms", F.posexplode("terms").alias("place", "one")
    )
    right_context = F.explode(F.slice("terms", F.col("place") + 2, window)).alias(
        "other"
    )
    pairs_df = tokens_df.select("copies", "one", right_context).filter(
        F.col("one") != F.col("other")
    )
    low = F.least("one", "other")
    high = F.greatest("one", "other")
    grouped_pairs = pairs_df.groupBy(low.alias("low"), high.alias("high"))
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "term", "context"
    )
    return grouped_pairs.agg(F.sum("copies").alias("weight")).select(
        symmetric_pairs, "weight"
    )


def _vector_column_names(size: int) -> list[str]:
    return [f"v{i}" for i in range(1, size + 1)]


def _l2_normalize(components: dict[str, Column]) -> dict[str, Column]:
    """Scale a vector of named components to unit L2 norm. A zero vector becomes null."""
    norm = F.sqrt(sum(component * component for component in components.values()))
    return {
        name: F.try_divide(component, norm) for name, component in components.items()
    }
