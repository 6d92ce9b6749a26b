"""The sentiment classifier's coefficients after each training iteration.

MLlib does not expose intermediate coefficients and cannot resume a fit. Training is deterministic,
however, so a fit stopped after n iterations reproduces the state of a longer fit at iteration n.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.matrices import to_lists
from threadlens.models.classifier import fit_classifier
from threadlens.operators.ngrams import get_active_indices
from threadlens.session import cached


def fit_coefficient_history(
    train_df: DataFrame, penalty: float, passes: int
) -> list[np.ndarray]:
    """Return the classifier's coefficients after each of 1 to ``passes`` iterations.

    Each matrix is indexed as ``[feature, class]``, with the intercepts in the last row.
    """
    with cached(train_df.select("features", "actual")) as examples_df:
        # Fit sequentially, since every running fit caches its own copy of the training data.
        models = (
            fit_classifier(examples_df, penalty, max_iter)
            for max_iter in range(1, passes + 1)
        )
        return [
            np.vstack(
                [model.coefficientMatrix.toArray().T, model.interceptVector.toArray()]
            )
            for model in models
        ]


def predict_per_iteration(history: Sequence[np.ndarray], features: Column) -> Column:
    """Return an array column with the predicted class index for each iteration in ``history``."""

    @F.arrow_udf("array<bigint>")
    def predict_classes(active_indices: pa.Array) -> pa.Array:
        return to_lists(
            np.column_stack(
                [
                    _compute_margins(coefficients, active_indices).argmax(1)
                    for coefficients in history
                ]
            )
        )

    return predict_classes(
        F.array_append(get_active_indices(features), len(history[0]) - 1)
    )


def _compute_margins(coefficients: np.ndarray, active_indices: pa.Array) -> np.ndarray:
    lengths = active_indices.value_lengths().to_numpy()
    return np.add.reduceat(
        coefficients[active_indices.flatten()], np.cumsum(lengths) - lengths
    )
