"""Build a corpus from the posts in the thread table, with one document per thread row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import salted_join
from threadlens.operators.threads import TEXT_KEY, deduplicate_comments, text_hash
from threadlens.workspace import materialize


@dataclass(frozen=True)
class Corpus:
    """Documents stored as distinct texts with weights.

    A post counts as one document per comment. Processing each text once, weighted by ``copies``,
    gives the same statistics at lower cost and avoids skew: even a post with a third of all
    comments is a single row. ``documents`` holds each document's ``comment_id`` and ``TEXT_KEY``.
    """

    threads: DataFrame
    documents: DataFrame

    @classmethod
    def of(cls, threads_df: DataFrame) -> Corpus:
        return cls(
            threads_df, deduplicate_comments(threads_df, "submission_id", text_hash())
        )

    def stored(self) -> Corpus:
        """Return a copy with ``documents`` materialized, so reusing it does not rescan the posts."""
        return replace(self, documents=materialize(self.documents))

    def texts(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return each distinct text's ``TEXT_KEY``, ``content`` and document count (``copies``).

        ``transform`` may replace ``content`` with derived values. It runs before the counts are
        joined, so that the join shuffles only those values.
        """
        texts_df = (
            self.threads.select("submission_id", "content")
            .distinct()
            .select("*", text_hash())
        )
        counts_df = self.documents.groupBy(*TEXT_KEY).agg(F.count("*").alias("copies"))
        return (transform(texts_df) if transform else texts_df).join(
            counts_df, list(TEXT_KEY)
        )

    def per_document(self, results_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Join results keyed by ``TEXT_KEY`` back to every ``comment_id`` that shares the text."""
        counts_df = texts_df.select(*TEXT_KEY, F.col("copies").alias("count"))
        joined_df = salted_join(
            self.documents, results_df, TEXT_KEY, ["comment_id"], key_counts=counts_df
        )
        return joined_df.drop(*TEXT_KEY)
