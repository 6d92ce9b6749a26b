"""Collocation detection: find bigrams that occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import lookup_join
from threadlens.workspace import materialize

MIN_SCORE = 30.0


def find_collocations(texts_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each bigram ``phrase`` with a log-likelihood ``score`` (Dunning, 1993) >= ``min_score``.

    ``texts_df`` has a ``terms`` array and a ``copies`` count. Duplicates are included in
    ``n_occurrences``, but are not independent evidence, so the score counts each text once.
    """
    bigrams_df = materialize(_count_bigrams(texts_df))
    counts_df = bigrams_df.withColumn("n_all", bigrams_df.agg(F.sum("n")).scalar())
    for term_col, other_col in (("first", "second"), ("second", "first")):
        agg_exprs = F.sum("n").alias(f"n_{term_col}"), F.count("*").alias("count")
        marginals_df = materialize(bigrams_df.groupBy(term_col).agg(*agg_exprs))
        counts_df = lookup_join(
            counts_df, marginals_df, term_col, spread_by=[other_col]
        )

    n_both, n_first, n_second, total = (
        F.col(name).cast("double") for name in ("n", "n_first", "n_second", "n_all")
    )
    score = 2 * (
        _log_likelihood_term(n_both, n_first * n_second / total)
        + _log_likelihood_term(n_first - n_both, n_first * (total - n_second) / total)
        + _log_likelihood_term(n_second - n_both, (total - n_first) * n_second / total)
        + _log_likelihood_term(
            total - n_first - n_second + n_both,
            (total - n_first) * (total - n_second) / total,
        )
    )
    phrase = F.concat_ws(" ", "first", "second").alias("phrase")
    collocations_df = counts_df.filter(
        (n_both * total > n_first * n_second) & (score >= min_score)
    )
    return collocations_df.select(phrase, "n_occurrences", score.alias("score"))


def _count_bigrams(texts_df: DataFrame) -> DataFrame:
    """Count each (``first``, ``second``) bigram. ``n`` is not weighted by ``copies``."""
    terms = F.col("terms")
    next_terms = F.slice(terms, 2, F.size(terms))
    bigrams = F.inline(F.arrays_zip(terms.alias("first"), next_terms.alias("second")))
    grouped = texts_df.select("copies", bigrams).na.drop().groupBy("first", "second")
    return grouped.agg(F.count("*").alias("n"), F.sum("copies").alias("n_occurrences"))


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
