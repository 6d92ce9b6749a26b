"""Classification and regression metrics, each computed in one aggregation grouped by ``by``.

Classifier predictions have the columns ``actual`` and ``predicted`` and, where needed, ``probs``,
the array of class probabilities. ROC and precision-recall curves are in ``curves``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.numbers import pearson_from_moments, has_multiple_values
from threadlens.operators.rows import union_projections

# Probabilities are clipped to this minimum to keep cross-entropy finite.
MIN_PROBABILITY = 1e-7


def confusion_matrix(
    predictions_df: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for every pair of actual and predicted classes, including zero counts."""
    cells = list(product(classes, classes))
    count_exprs = (
        F.count_if((F.col("actual") == a) & (F.col("predicted") == p)) for a, p in cells
    )
    counts_df = predictions_df.groupBy(*by).agg(F.array(*count_exprs).alias("counts"))
    projections = (
        {"actual": F.lit(a), "predicted": F.lit(p), "n_rows": F.col("counts")[index]}
        for index, (a, p) in enumerate(cells)
    )
    return union_projections(counts_df, by, projections)


def normalize_confusion_matrix(
    matrix_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each cell's ``share`` of its actual class, or null if the class has no rows."""
    class_total = F.sum("n_rows").over(Window.partitionBy(*by, "actual"))
    return matrix_df.withColumn("share", F.try_divide("n_rows", class_total))


def compute_classification_metrics(
    predictions_df: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``weighted_f1``, ``cross_entropy`` and ``squared_error``.

    Spark prunes any metrics that the caller does not select.
    """
    n_rows = F.count("*")
    weighted_f1 = squared_error = p_actual = F.lit(0.0)
    for index, name in enumerate(classes):
        is_actual = F.col("actual") == name
        is_predicted = F.col("predicted") == name
        n_actual = F.count_if(is_actual)
        tp = F.count_if(is_actual & is_predicted)
        f1 = 2 * tp / F.greatest(n_actual + F.count_if(is_predicted), F.lit(1))
        weighted_f1 += n_actual * f1
        p = F.col("probs")[index]
        y_true = is_actual.cast("double")
        squared_error += (p - y_true) * (p - y_true)
        p_actual += p * y_true
    return predictions_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.try_divide(weighted_f1, n_rows).alias("weighted_f1"),
        F.avg(-F.log(F.greatest(p_actual, F.lit(MIN_PROBABILITY)))).alias(
            "cross_entropy"
        ),
        (F.avg(squared_error) / len(classes)).alias("squared_error"),
    )


def compute_regression_metrics(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse`` and ``r2`` (null if the actual values are constant)."""
    error = F.col(actual_col) - F.col(predicted_col)
    mse = F.avg(error * error)
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            has_multiple_values(F.col(actual_col)),
            1 - F.try_divide(mse, F.var_pop(actual_col)),
        ).alias("r2"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair ``x``, ``y`` of non-null columns in one pass."""
    # Sort each pair so that (x, y) and (y, x) share one aggregate and the matrix is exactly symmetric.
    covariances = (F.covar_pop(*sorted(pair)) for pair in product(columns, columns))
    moments_df = df.agg(
        F.array(*covariances).alias("covariances"),
        F.array(*(has_multiple_values(F.col(name)) for name in columns)).alias(
            "varying"
        ),
    )
    cells_df = moments_df.select(
        "*", F.posexplode("covariances").alias("cell", "covariance")
    )
    x = F.floor(F.col("cell") / len(columns))
    y = F.col("cell") % len(columns)

    def variance(index: Column) -> Column:
        return F.when(
            F.col("varying")[index], F.col("covariances")[index * (len(columns) + 1)]
        )

    names = F.lit(list(columns))
    r = pearson_from_moments(F.col("covariance"), variance(x), variance(y))
    return cells_df.select(names[x].alias("x"), names[y].alias("y"), r.alias("r"))
