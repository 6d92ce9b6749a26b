"""Input loaders shared across job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.numbers import is_finite_vector
from threadlens.operators import quotes
from threadlens.operators.cleaning import TextCleaner
from threadlens.operators.corpus import Corpus
from threadlens.operators.threads import label_threads
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import materialize

POST_VECTOR_SIZE = 32


def build_word_cleaner(tables: TableCatalog) -> TextCleaner:
    """Build a text cleaner without a lexicon, for jobs that do not need sentiment."""
    return TextCleaner(tables.read("stop_words"), tables.read("lemmas"))


def build_sentiment_cleaner(tables: TableCatalog) -> TextCleaner:
    return TextCleaner(
        tables.read("stop_words"), tables.read("lemmas"), tables.read("lexicon")
    )


def load_labelled_threads(tables: TableCatalog) -> DataFrame:
    """Load all thread rows, including duplicates, with post and comment sentiment."""
    return label_threads(tables.read("threads"), build_sentiment_cleaner(tables))


def load_post_corpus(tables: TableCatalog) -> Corpus:
    return Corpus.of(tables.read("threads"))


def materialize_post_terms(tables: TableCatalog, corpus: Corpus) -> DataFrame:
    """Materialize the ``terms`` and ``copies`` of each distinct post text for reuse."""
    texts = build_word_cleaner(tables).annotate(
        corpus.texts(), "content", terms="terms"
    )
    return materialize(texts.drop("content"))


def load_post_vectors(tables: TableCatalog) -> DataFrame:
    """Load ``submission_id`` and ``vector`` for finite post embeddings of the expected size."""
    embedding = F.col("embedding")
    valid = tables.read("post_embeddings").filter(
        is_finite_vector(embedding, POST_VECTOR_SIZE)
    )
    return valid.select(
        "submission_id", embedding.cast("array<double>").alias("vector")
    )


def load_studio_quotes(tables: TableCatalog) -> DataFrame:
    return quotes.parse_quotes(tables.read("daily_quotes"))


def load_quotes_on_post_dates(tables: TableCatalog) -> DataFrame:
    """Load the quotes for dates that have an opening price and at least one post."""
    post_dates = (
        quotes.with_post_date(tables.read("threads")).select("new_date").distinct()
    )
    joined = quotes.join_quotes(post_dates, load_studio_quotes(tables))
    return joined.na.drop(subset=["open_price"]).drop("new_date")
