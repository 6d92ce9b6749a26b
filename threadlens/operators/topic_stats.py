"""Metrics for topics, whether learned or defined by seed phrases.

Most functions take *topic terms*: rows of ``topic``, ``term`` and ``n_occurrences``. For a learned
topic, ``n_occurrences`` is an expected count and may be fractional.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.numbers import desc_rounded
from threadlens.operators.ranking import get_top_n
from threadlens.operators.terms import count_documents

TOP_TERMS = 20
# Avoids log(0) for two terms that never co-occur in a document.
_SMOOTHING = 1e-12


def compute_prevalence(topic_terms: DataFrame) -> DataFrame:
    """Compute each topic's occurrences (``topic_size``) and share of the total (``prevalence``)."""
    sizes = topic_terms.groupBy("topic").agg(F.sum("n_occurrences").alias("topic_size"))
    prevalence = F.col("topic_size") / F.sum("topic_size").over(Window.partitionBy())
    return sizes.withColumn("prevalence", prevalence)


def rank_relevant_terms(
    topic_terms: DataFrame, n: int = 30, lambda_percents: Sequence[int] = (100, 60)
) -> DataFrame:
    """Return each topic's ``n`` most relevant terms for each lambda (Sievert and Shirley, 2014).

    At 100 percent, terms are ranked by ``phi``, the term's probability within the topic. Lower
    values give more weight to its lift over the term's marginal probability.
    """
    count = F.col("n_occurrences")
    p_topic_given_term = count / F.sum(count).over(Window.partitionBy("term"))
    with_lift = _with_prevalence_and_phi(topic_terms).withColumn(
        "lift", F.try_divide(p_topic_given_term, "prevalence")
    )
    lambda_ = F.col("lambda_percent") / 100
    scored = with_lift.withColumn(
        "lambda_percent", F.explode(F.lit(list(lambda_percents)))
    ).select(
        "topic",
        "lambda_percent",
        "term",
        "phi",
        (lambda_ * F.log("phi") + (1 - lambda_) * F.log("lift")).alias("relevance"),
        "prevalence",
    )
    order_by = [desc_rounded(F.col("relevance")), "term"]
    return get_top_n(scored, n, order_by, per=["topic", "lambda_percent"])


def compute_js_divergences(
    topic_terms: DataFrame, topics: Sequence[str] | Sequence[int]
) -> DataFrame:
    """Compute the Jensen-Shannon ``divergence`` of each pair of ``topics`` that both have terms."""
    phi_by_topic = F.map_from_entries(F.collect_list(F.struct("topic", "phi"))).alias(
        "shares"
    )
    by_term = _with_prevalence_and_phi(topic_terms).groupBy("term").agg(phi_by_topic)
    topics_a, topics_b = map(
        list, zip(*combinations_with_replacement(sorted(topics), 2))
    )
    topic_pairs = F.arrays_zip(F.lit(topics_a), F.lit(topics_b))
    exploded = by_term.select(
        "shares", F.inline(topic_pairs).alias("topic_a", "topic_b")
    )
    p, q = (
        F.coalesce(F.col("shares")[F.col(name)], F.lit(0.0))
        for name in ("topic_a", "topic_b")
    )

    def kl_to_mixture(prob: Column) -> Column:
        return F.sum(F.when(prob > 0, prob * F.log(2 * prob / (p + q))))

    # A topic without terms has a null KL divergence, which makes the sum null too.
    js_divergence = ((kl_to_mixture(p) + kl_to_mixture(q)) / 2).alias("divergence")
    divergences = (
        exploded.filter("topic_a < topic_b")
        .groupBy("topic_a", "topic_b")
        .agg(js_divergence)
        .na.drop()
    )
    return divergences.withColumn("divergence", F.greatest("divergence", F.lit(0.0)))


def collect_top_terms(top_terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``term`` into one ``top_terms`` array per ``keys`` group, ordered by ``rank``."""
    sorted_terms = F.array_sort(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy(*keys).agg(sorted_terms.alias("top_terms"))


def compute_umass_coherence(
    top_terms: DataFrame, texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute UMass ``coherence`` (Mimno et al., 2011) and ``n_top_terms`` per list of top terms.

    ``top_terms`` has the list's ``keys``, a ``rank`` and a ``term``. It is collected and sent to
    every task, so it should contain only a few terms per topic; ``texts`` can be any size.
    """
    cooccurrences = _count_cooccurrences(
        collect_top_terms(top_terms, keys), texts, keys
    )
    joint_probs = cooccurrences.withColumn(
        "share", F.col("n_documents") / count_documents(texts)
    )
    is_diagonal = F.col("first") == F.col("second")
    p_first = F.max(F.when(is_diagonal, F.col("share"))).over(
        Window.partitionBy(*keys, "first")
    )
    score = F.log(F.try_divide(F.col("share") + _SMOOTHING, p_first))
    return (
        joint_probs.withColumn("score", score)
        .groupBy(*keys)
        .agg(
            F.count_if(is_diagonal).cast("int").alias("n_top_terms"),
            F.avg(F.when(~is_diagonal, F.col("score"))).alias("coherence"),
        )
    )


def _with_prevalence_and_phi(topic_terms: DataFrame) -> DataFrame:
    """Add the topic's ``prevalence`` and ``phi``, the term's probability within the topic."""
    # Safe to broadcast: one row per topic.
    joined = topic_terms.join(F.broadcast(compute_prevalence(topic_terms)), "topic")
    return joined.withColumn("phi", F.try_divide("n_occurrences", "topic_size"))


def _count_cooccurrences(
    term_lists: DataFrame, texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the documents containing each pair of a list's terms, at indices ``first <= second``.

    Each task multiplies a binary term-text matrix by its transpose, so it emits one small matrix
    per list regardless of how many texts it reads.
    """
    term_table = term_lists.toArrow()
    vocab = pc.unique(pc.list_flatten(term_table["top_terms"]))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_indices = [
            pc.index_in(terms.values, vocab).to_numpy()
            for terms in term_table["top_terms"]
        ]
        matrices = [np.zeros((len(indices), len(indices))) for indices in term_indices]
        for batch in batches:
            incidence = _build_incidence_matrix(batch["terms"], vocab)
            copies = batch["copies"].to_numpy()
            for matrix, indices in zip(matrices, term_indices):
                term_rows = incidence[indices].astype(float)
                matrix += (term_rows * copies) @ term_rows.T
        for list_index, matrix in enumerate(matrices):
            first, second = np.triu_indices(len(matrix))
            key_arrays = {
                key: pa.repeat(term_table[key][list_index], len(first)) for key in keys
            }
            counts = {
                "first": first,
                "second": second,
                "n_documents": matrix[first, second],
            }
            yield pa.record_batch(key_arrays | counts)

    schema = f"{term_lists.select(*keys).schema.toDDL()}, first long, second long, n_documents double"
    partial_counts = texts.select("terms", "copies").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(*keys, "first", "second").agg(
        F.sum("n_documents").alias("n_documents")
    )


def _build_incidence_matrix(texts: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Build a boolean ``[term, text]`` matrix, with a final row for out-of-vocabulary terms."""
    incidence = np.zeros((len(vocab) + 1, len(texts)), bool)
    term_indices = pc.index_in(texts.flatten(), vocab).fill_null(len(vocab))
    incidence[term_indices.to_numpy(), texts.value_parent_indices().to_numpy()] = True
    return incidence
