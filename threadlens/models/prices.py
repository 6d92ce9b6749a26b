"""Autoregressive model of scaled opening prices, fitted with Huber loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.numbers import inverse_min_max_scale

# The loss is quadratic for residuals up to this threshold and linear above it.
HUBER_DELTA = 1.0
MAX_ITERATIONS = 50


@dataclass(frozen=True)
class PriceModel:
    """Linear model over lagged prices.

    ``coefficients`` holds the intercept followed by one coefficient per ``lags`` column, or is
    None if there was no training data.
    """

    lags: Sequence[str]
    coefficients: Sequence[float] | None

    def scaled_prediction(self) -> Column:
        if self.coefficients is None:
            return F.lit(None).cast("double")
        intercept, *slopes = self.coefficients
        return sum(
            (F.col(lag) * slope for lag, slope in zip(self.lags, slopes)),
            F.lit(intercept),
        )

    def predicted_price(self) -> Column:
        """Return the prediction rescaled to price units using each row's ``low`` and ``high``."""
        return inverse_min_max_scale(
            self.scaled_prediction(), F.col("low"), F.col("high")
        )


def fit_price_model(
    windows_df: DataFrame,
    lag_cols: Sequence[str],
    target_col: str,
    delta: float = HUBER_DELTA,
) -> PriceModel:
    """Fit by iteratively reweighted least squares, with a single aggregation per iteration.

    MLlib's Huber regression also estimates a scale, which collapses when many prices stay
    unchanged, and it needs dozens of iterations where this usually needs two.
    """
    model = PriceModel(lag_cols, None)
    regressors = [F.lit(1.0), *map(F.col, lag_cols)]
    for _ in range(MAX_ITERATIONS):
        # greatest() skips the null residuals in the first iteration, so all rows get equal weight.
        weight = delta / F.greatest(
            F.abs(F.col(target_col) - model.scaled_prediction()), F.lit(delta)
        )
        sums = [
            F.array(*(F.sum(weight * x * y) for y in [*regressors, F.col(target_col)]))
            for x in regressors
        ]
        normal_equations = np.array(windows_df.agg(*sums).first(), dtype=float)
        if np.isnan(normal_equations).any():
            break
        solution = np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[0]
        previous = model.coefficients
        model = PriceModel(lag_cols, solution.tolist())
        if previous is not None and np.allclose(solution, previous, rtol=0, atol=1e-7):
            break
    return model
