"""Sentence, word and term analysis jobs. Each post counts as one document per comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import phrases, terms, tokens
from threadlens.operators.corpus import Corpus
from threadlens.operators.threads import TEXT_KEY, deduplicate_comments
from threadlens.plans.inputs import (
    load_post_corpus,
    materialize_post_terms,
    build_sentiment_cleaner,
    build_word_cleaner,
)
from threadlens.presets import WORD_CLOUD_STOP_WORDS
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import materialize


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every comment into its sentences.

    A sentence ends at a full stop, exclamation mark or question mark followed by whitespace.
    """
    comments = deduplicate_comments(
        TableCatalog(spark, data_dir).read("threads"), "comment_body"
    )
    return tokens.split_sentences(comments, ["comment_id"], "comment_body")


def trace_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source token and lexicon weight of each cleaned word in every comment.

    Analysts can use this to explain a comment's sentiment label.
    """
    catalog = TableCatalog(spark, data_dir)
    comments = deduplicate_comments(catalog.read("threads"), "comment_body")
    lemmas = tokens.deduplicate_lemmas(catalog.read("lemmas"))
    comment_tokens = tokens.tokenize(comments, ["comment_id"], "comment_body")
    words = tokens.to_words(comment_tokens, catalog.read("stop_words"), lemmas)
    weighted = words.join(catalog.read("lexicon"), "word", "left")
    return weighted.select(
        *words.columns, F.coalesce("weight", F.lit(0)).alias("weight")
    )


def analysis_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms of every document, as used by word statistics and topic models.

    Returns one row per comment, with its post's space-separated terms and the term count.
    """
    catalog = TableCatalog(spark, data_dir)
    documents = build_word_cleaner(catalog).annotate(
        catalog.read("threads"), "content", terms="list"
    )
    return deduplicate_comments(
        documents,
        F.array_join("list", " ").alias("terms"),
        F.size("list").alias("n_terms"),
    )


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the posts' vocabulary, with term ids, frequencies and inverse document frequencies.

    No minimum frequency is applied. Ids start at 0 and follow code point order.
    """
    catalog = TableCatalog(spark, data_dir)
    texts = materialize_post_terms(catalog, load_post_corpus(catalog))
    vocabulary = terms.with_term_ids(_build_vocabulary(texts).drop("n_texts"))
    return vocabulary.select("term", "term_id", "n_occurrences", "doc_freq", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posts' document-term matrix, with counts and L2-normalized TF-IDF scores.

    Returns one row per document and term it contains. A document's squared scores sum to 1.
    """
    catalog = TableCatalog(spark, data_dir)
    corpus = load_post_corpus(catalog).stored()
    texts = materialize_post_terms(catalog, corpus)
    return corpus.per_document(
        _scores(texts, materialize(_build_vocabulary(texts))), texts
    )


def top_tfidf_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the most characteristic terms of every document.

    These are the ``n`` terms with the highest ``tfidf_weights``, ranked from 1.
    """
    catalog = TableCatalog(spark, data_dir)
    corpus = load_post_corpus(catalog).stored()
    texts = materialize_post_terms(catalog, corpus)
    return _get_top_terms_per_document(
        corpus, texts, materialize(_build_vocabulary(texts)), n
    )


def top_words_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Rank the posts' most frequent terms.

    Also writes statistics for every term, and each document's top terms by TF-IDF.
    """
    catalog = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    corpus = load_post_corpus(catalog).stored()
    texts = materialize_post_terms(catalog, corpus)
    vocabulary = outputs.write("term_statistics", _build_vocabulary(texts))
    output_tables = outputs.write_all(
        top_words=terms.get_top_terms_by_frequency(
            vocabulary.select("term", "n_occurrences"), n
        ),
        top_tfidf_terms=_get_top_terms_per_document(corpus, texts, vocabulary, n),
    )
    return output_tables["top_words"]


def word_cloud_weights(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Return the posts' most frequent words and their relative weights for a word cloud.

    Both stop words and filler words are excluded. The most frequent word has weight 1.
    """
    catalog = TableCatalog(spark, data_dir)
    texts = build_word_cleaner(catalog).annotate(
        load_post_corpus(catalog).texts(), "content", words="terms"
    )
    stop_words = catalog.read("stop_words").withColumnRenamed("word", "term")
    counts = terms.count_occurrences(texts).join(stop_words, "term", "left_anti")
    counts = counts.filter(~F.col("term").isin(*WORD_CLOUD_STOP_WORDS))
    return terms.compute_word_cloud_weights(counts, n).withColumnRenamed("term", "word")


def word_cloud_phrases(
    spark: SparkSession, data_dir: str, min_score: float = phrases.MIN_SCORE
) -> DataFrame:
    """Find bigram collocations in the posts, to display as single phrases in a word cloud.

    A bigram qualifies if it occurs far more often than expected from its terms' frequencies.
    """
    catalog = TableCatalog(spark, data_dir)
    return phrases.find_collocations(
        materialize_post_terms(catalog, load_post_corpus(catalog)), min_score
    )


def top_words_by_sentiment(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """List the most frequent comment words for each sentiment: negative, neutral and positive."""
    catalog = TableCatalog(spark, data_dir)
    group_cols = ["comment_sentiment"]
    comments = deduplicate_comments(catalog.read("threads"), "comment_body")
    comments = build_sentiment_cleaner(catalog).annotate(
        comments, "comment_body", words="terms", sentiment="comment_sentiment"
    )
    counts = terms.count_occurrences(
        comments.withColumn("copies", F.lit(1)), group_cols
    )
    return terms.get_top_terms_by_frequency(counts, n, group_cols).withColumnRenamed(
        "term", "word"
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    return terms.vocabulary(
        terms.term_counts(texts, TEXT_KEY), terms.count_documents(texts)
    )


def _scores(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    weights = terms.compute_tfidf_weights(
        terms.term_counts(texts, TEXT_KEY), vocabulary, TEXT_KEY
    )
    return terms.l2_normalize_weights(weights, TEXT_KEY)


def _get_top_terms_per_document(
    corpus: Corpus, texts: DataFrame, vocabulary: DataFrame, n: int
) -> DataFrame:
    top_terms = terms.get_top_terms_by_score(
        _scores(texts, vocabulary).drop("tf"), n, TEXT_KEY
    )
    return corpus.per_document(top_terms, texts)
