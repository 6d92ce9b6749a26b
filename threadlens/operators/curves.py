"""Exact ROC curves and AUC metrics for score logs of any size.

Operators take rows with a numeric ``score`` and a boolean ``is_target``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.ranking import with_running_totals
from threadlens.operators.rows import union_projections
from threadlens.workspace import materialize


def expand_one_vs_rest(
    predictions_df: DataFrame,
    classes: Sequence[str],
    targets: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per prediction and ``target`` class, scored by its probability in ``probs``."""
    projections = (
        {
            "target": F.lit(target),
            "score": F.col("probs")[classes.index(target)],
            "is_target": F.col("actual") == target,
        }
        for target in targets
    )
    return union_projections(predictions_df, by, projections)


def roc_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` per score ``threshold``. A rate is null if its class is empty."""
    return _compute_roc_rates(_count_by_threshold(scores_df, by), by)


def roc_curve_with_auc(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``roc_curve`` with the group's ``roc_area`` on every row. Assumes few groups."""
    points_df = materialize(_count_by_threshold(scores_df, by)).withColumn(
        "_group", F.struct(F.lit(0), *by)
    )
    auc = F.try_divide(
        F.try_divide(_count_concordant_pairs(), F.sum("n_target")), F.sum("n_other")
    )
    auc_df = points_df.groupBy("_group").agg(auc.alias("roc_area"))
    return (
        _compute_roc_rates(points_df, ["_group", *by])
        .join(F.broadcast(auc_df), "_group")
        .drop("_group")
    )


def compute_comparison_metrics(
    predictions_df: DataFrame, target: str, score: Column, by: Sequence[str]
) -> DataFrame:
    """Compute counts, accuracy and AUCs per group from the ``actual`` and ``predicted`` classes.

    ``roc_area`` and ``pr_area`` rank the rows by ``score``. ``hard_roc_area`` and ``hard_pr_area``
    rank them only by whether ``target`` was predicted. AUCs are null unless the group has both
    positive and negative rows.
    """
    is_target = F.col("actual") == target
    predicts_target = F.col("predicted") == target
    points_df = _count_by_threshold(
        predictions_df.withColumns({"score": score, "is_target": is_target}),
        by,
        n_correct=F.col("actual") == F.col("predicted"),
        n_hits=predicts_target & is_target,
        n_false_alarms=predicts_target & ~is_target,
    )
    delta_tp = F.col("n_target")
    delta_fp = F.col("n_other")
    tp, fp = F.col("targets"), F.col("others")
    precision = _precision(tp, fp)
    prev_precision = F.coalesce(_precision(tp - delta_tp, fp - delta_fp), precision)
    count_cols = ("n_target", "n_other", "n_correct", "n_hits", "n_false_alarms")
    totals_df = points_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        _count_concordant_pairs().alias("pairs_won"),
        F.sum(delta_tp * (prev_precision + precision) / 2).alias("precision_sum"),
    )

    n_target = F.col("n_target")
    n_other = F.col("n_other")
    recall = F.try_divide("n_hits", n_target)
    base_rate = _precision(n_target, n_other)
    hard_precision = F.coalesce(
        _precision(F.col("n_hits"), F.col("n_false_alarms")), base_rate
    )
    auc_exprs = {
        "roc_area": F.col("pairs_won") / n_target / n_other,
        "pr_area": F.col("precision_sum") / n_target,
        "hard_roc_area": (recall + 1 - F.col("n_false_alarms") / n_other) / 2,
        "hard_pr_area": recall * hard_precision
        + (1 - recall) * (hard_precision + base_rate) / 2,
    }
    return totals_df.select(
        *by,
        (n_target + n_other).alias("n_rows"),
        "n_target",
        "n_correct",
        "n_hits",
        (F.col("n_correct") / (n_target + n_other)).alias("accuracy"),
        *(
            F.when((n_target > 0) & (n_other > 0), auc).alias(name)
            for name, auc in auc_exprs.items()
        ),
    )


def _count_by_threshold(
    scores_df: DataFrame, by: Sequence[str], **extra_conditions: Column
) -> DataFrame:
    """Count rows per distinct score, with cumulative ``targets`` and ``others`` at or above it."""
    conditions = {
        "n_target": F.col("is_target"),
        "n_other": ~F.col("is_target"),
        **extra_conditions,
    }
    counts_df = scores_df.groupBy(*by, "score").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    values = {"targets": F.col("n_target"), "others": F.col("n_other")}
    return with_running_totals(counts_df, [F.desc("score")], values, per=by)


def _compute_roc_rates(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return points_df.select(
        *by,
        F.col("score").alias("threshold"),
        F.try_divide("others", "others_total").alias("fpr"),
        F.try_divide("targets", "targets_total").alias("tpr"),
    )


def _count_concordant_pairs() -> Column:
    """Return an aggregate counting pairs where a positive outscores a negative; ties count as 0.5."""
    return F.sum(F.col("n_other") * (F.col("targets") - F.col("n_target") / 2))


def _precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp, tp + fp)
