"""Word counts, vocabularies and TF-IDF.

Operators take *texts*: rows with a ``terms`` array and ``copies``, the number of documents the
row represents. A vocabulary is always a DataFrame, since it grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.numbers import desc_rounded
from threadlens.operators.joins import MAX_BROADCAST_ROWS, lookup_join, salted_join
from threadlens.operators.ranking import with_running_totals, get_top_n


def count_documents(texts: DataFrame) -> Column:
    """Return the number of documents, including those without terms, as a scalar subquery."""
    return texts.agg(F.sum("copies")).scalar()


def count_occurrences(texts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_occurrences`` for each ``term``, overall or within each ``per`` group."""
    exploded = texts.select(*per, "copies", F.explode("terms").alias("term"))
    return exploded.groupBy(*per, "term").agg(F.sum("copies").alias("n_occurrences"))


def get_top_terms_by_frequency(
    counts: DataFrame, n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` most frequent terms, ranked. Ties are broken by term, ascending."""
    return get_top_n(counts, n, [F.desc("n_occurrences"), "term"], per)


def compute_word_cloud_weights(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent terms, with ``weight`` relative to the highest count."""
    weight = F.col("n_occurrences") / F.max("n_occurrences").over(Window.partitionBy())
    return get_top_terms_by_frequency(counts, n).select(
        "term", "n_occurrences", weight.alias("weight")
    )


def term_counts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the long-form document-term matrix: ``keys``, ``copies``, ``term`` and count ``tf``.

    Counts come from run-length encoding each text's sorted terms, which avoids a shuffle.
    """
    terms, end = F.col("terms"), F.col("end")
    with_sorted_terms = texts.filter(F.size(terms) > 0).withColumn(
        "terms", F.sort_array(terms)
    )
    positions = F.sequence(F.lit(1), F.size(terms))
    run_ends = F.filter(
        positions, lambda pos: ~terms[pos - 1].eqNullSafe(F.get(terms, pos))
    )
    runs = with_sorted_terms.withColumn("ends", run_ends).select(
        "*", F.posexplode_outer("ends").alias("run", "end")
    )
    start = F.coalesce(F.get("ends", F.col("run") - 1), F.lit(0))
    return runs.select(
        *keys, "copies", terms[end - 1].alias("term"), (end - start).alias("tf")
    )


def pooled_term_counts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``term_counts``, treating all texts with the same ``keys`` as one document.

    Texts without terms produce a null ``term``, so that their document can still be counted.
    """
    exploded = texts.select(*keys, F.explode_outer("terms").alias("term"))
    return exploded.groupBy(*keys, "term").agg(
        F.count("*").alias("tf"), F.lit(1).alias("copies")
    )


def vocabulary(counts: DataFrame, n_docs: Column) -> DataFrame:
    """Aggregate ``term_counts`` by term: ``n_occurrences``, ``doc_freq``, ``n_texts`` and ``idf``.

    ``idf`` is smoothed, and 1 is added so that a term in every document has a non-zero weight.
    """
    non_null_counts = counts.filter(F.col("term").isNotNull())
    totals = non_null_counts.groupBy("term").agg(
        F.sum(F.col("tf") * F.col("copies")).alias("n_occurrences"),
        F.sum("copies").alias("doc_freq"),
        F.count("*").alias("n_texts"),
    )
    return totals.withColumn("idf", F.log((n_docs + 1) / (F.col("doc_freq") + 1)) + 1)


def with_term_ids(vocab: DataFrame) -> DataFrame:
    """Add ``term_id``, a contiguous zero-based index of the terms in code point order."""
    indexed = with_running_totals(vocab, ["term"], {"_place": F.lit(1)})
    return indexed.select(*vocab.columns, (F.col("_place") - 1).alias("term_id"))


def compute_tfidf_weights(
    counts: DataFrame,
    vocab: DataFrame,
    keys: Sequence[str],
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``keys``, ``term``, ``tf`` and the unnormalised ``weight``, ``tf * idf``.

    ``idf`` is looked up in ``vocab``, which should be materialised.
    """
    idf = vocab.select("term", "idf", F.col("n_texts").alias("count"))
    joined = lookup_join(counts, idf, "term", keys, max_broadcast_terms)
    return joined.select(
        *keys, "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def l2_normalize_weights(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """L2-normalise the output of ``compute_tfidf_weights`` per text into a ``score`` column."""
    l2_norm = F.sqrt(
        F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*keys))
    )
    return weights.withColumn("score", F.col("weight") / l2_norm).drop("weight")


def l2_normalize_pooled_weights(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``l2_normalize_weights``, for pooled documents whose terms may not fit in one task."""
    l2_norms = weights.groupBy(*keys).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length"),
        F.count("*").alias("count"),
    )
    joined = salted_join(
        weights, l2_norms.drop("count"), keys, ["term"], key_counts=l2_norms
    )
    return joined.withColumn("score", F.col("weight") / F.col("_length")).drop(
        "weight", "_length"
    )


def get_top_terms_by_score(scores: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Rank each document's ``n`` highest-scoring terms. Ties are broken by term, ascending."""
    return get_top_n(scores, n, [desc_rounded(F.col("score")), "term"], per=keys)
