"""Jobs that train sentiment models on rater labels and run inference on posts and comments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.sentiment import CLASSES, class_index, predicted_class
from threadlens.functions.text import split_words
from threadlens.models.classifier import MAX_ITERATIONS, classify, fit_classifier
from threadlens.models.networks import SparseScorer, fit_networks
from threadlens.models.partitions import compute_task_count
from threadlens.models.pretrained import PretrainedSentiment
from threadlens.models.training_history import (
    fit_coefficient_history,
    predict_per_iteration,
)
from threadlens.operators import curves, evaluation
from threadlens.operators.cleaning import TextCleaner
from threadlens.operators.joins import salted_join
from threadlens.operators.ngrams import NgramVocabulary, get_active_indices
from threadlens.operators.rows import union_projections
from threadlens.operators.splits import TEST, TRAIN, stratified_split
from threadlens.operators.threads import (
    TEXT_KEY,
    get_latest_records,
    deduplicate_comments,
    get_post_texts,
)
from threadlens.plans.inputs import (
    load_post_corpus,
    load_post_vectors,
    build_sentiment_cleaner,
    build_word_cleaner,
)
from threadlens.session import cached
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import TableCatalog, create_local_dataframe
from threadlens.workspace import materialize

SPLIT_SEED = 42
# L2 penalties on standardised features. Thousands of sparse n-gram features need stronger
# regularisation than a dense 32-dimensional embedding.
GRAM_PENALTY, VECTOR_PENALTY = 0.3, 0.01
# Hidden layer sizes of the networks being compared.
NETWORK_HIDDEN_LAYERS = {"narrow": (128, 32, 8), "wide": (256, 128, 64)}
# A task holds about 1,200 bytes of aggregation state for each comment it encodes.
MIN_COMMENTS_PER_TASK = 1_000
MAX_COMMENTS_PER_TASK = 40_000

_PREDICTION_SCHEMA = (
    "submission_id bigint, actual string, predicted string, "
    "p_negative double, p_neutral double, p_positive double"
)
_LABELLER_SCHEMA = (
    "labeller string, submission_id bigint, actual string, "
    "score double, fpr double, tpr double, roc_area double"
)


def stratified_post_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split of the rated posts, stratified by class.

    Only posts that have thread rows and one of the three class labels are included. All sentiment
    models share this split.
    """
    return _split_rated_posts(TableCatalog(spark, data_dir)).withColumnRenamed(
        "actual", "label"
    )


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon-based sentiment of each rated post with the rater's label.

    Returns a confusion matrix that counts each post once, with each cell also normalised by the
    total for its true class.
    """
    tables = TableCatalog(spark, data_dir)
    rated = get_post_texts(tables.read("threads")).join(
        _load_ratings(tables), "submission_id"
    )
    posts = build_sentiment_cleaner(tables).annotate(
        rated, "content", sentiment="predicted"
    )
    matrix = evaluation.normalize_confusion_matrix(
        evaluation.confusion_matrix(posts, CLASSES)
    )
    return matrix.withColumnRenamed("n_rows", "n_posts")


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifiers' unigram and bigram vocabulary from the training posts.

    The 5,999 most frequent n-grams each get a feature index (``slot``). Index 0 is reserved for
    out-of-vocabulary n-grams.
    """
    tables = TableCatalog(spark, data_dir)
    _, vocabulary = _encode_rated_posts(tables, build_word_cleaner(tables))
    return vocabulary.to_table(spark)


def ngram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active n-gram features of each rated post.

    One row per post and feature index (``slot``). Features are binary indicators, not counts.
    """
    tables = TableCatalog(spark, data_dir)
    posts, vocabulary = _encode_rated_posts(tables, build_word_cleaner(tables))
    feature_index = F.explode(get_active_indices(F.col("features"))).alias("slot")
    # The vocabulary size is bounded, so it is safe to broadcast.
    post_ngrams = posts.select("submission_id", "side", feature_index).join(
        F.broadcast(vocabulary.to_table(spark)), "slot"
    )
    return post_ngrams.select("submission_id", "slot", "side", "gram")


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the classifier on n-gram features and return its test set predictions.

    Writes the test metrics, the confusion matrix, and the ROC curve and AUC for the positive class.
    """
    tables = TableCatalog(spark, data_dir)
    posts = materialize(
        _encode_rated_posts(tables, build_word_cleaner(tables))[0].drop("words")
    )
    if _filter_split(posts, TRAIN).isEmpty():
        return create_local_dataframe(spark, [], _PREDICTION_SCHEMA)
    model = fit_classifier(_filter_split(posts, TRAIN), GRAM_PENALTY)
    predictions = classify(model, _filter_split(posts, TEST))
    return _publish_test_results(
        OutputStore(spark, out_dir), "classifier", predictions, by=[]
    )


def sentiment_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's training and test accuracy at each training iteration.

    One row per iteration of the classifier's own fit. Test accuracy that plateaus while training
    accuracy keeps rising shows where the model begins to overfit.
    """
    tables = TableCatalog(spark, data_dir)
    posts, _ = _encode_rated_posts(tables, build_word_cleaner(tables))
    if _filter_split(posts, TRAIN).isEmpty():
        base_schema = "epoch int, n_train bigint, n_test bigint, train_accuracy double"
        return create_local_dataframe(spark, [], f"{base_schema}, test_accuracy double")
    history = fit_coefficient_history(
        _filter_split(posts, TRAIN), GRAM_PENALTY, MAX_ITERATIONS
    )
    per_iteration = F.posexplode_outer(
        predict_per_iteration(history, F.col("features"))
    )
    predictions = posts.select(
        "side", "actual", per_iteration.alias("place", "predicted")
    )
    correct = (F.col("predicted") == class_index(F.col("actual"))).cast("int")
    split_filters = {side: F.col("side") == side for side in (TRAIN, TEST)}
    return predictions.groupBy((F.col("place") + 1).alias("epoch")).agg(
        *(
            F.count_if(in_split).alias(f"n_{side}")
            for side, in_split in split_filters.items()
        ),
        *(
            F.avg(F.when(in_split, correct)).alias(f"{side}_accuracy")
            for side, in_split in split_filters.items()
        ),
    )


def compare_sentiment_networks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a narrow and a wide neural network and return their test set predictions.

    Writes each network's test metrics, confusion matrix, ROC curve and AUC, and saves the
    networks with their vocabulary.
    """
    tables = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    posts, vocabulary = _encode_rated_posts(tables, build_word_cleaner(tables))
    posts = materialize(posts.drop("words"))
    if _filter_split(posts, TRAIN).isEmpty():
        return create_local_dataframe(
            spark, [], f"network string, {_PREDICTION_SCHEMA}"
        )
    networks = fit_networks(
        _filter_split(posts, TRAIN),
        "submission_id",
        len(vocabulary),
        NETWORK_HIDDEN_LAYERS,
    )
    results = []
    for name, network in networks.items():
        outputs.save_model(
            f"{name}_network", PipelineModel([network]), vocabulary.to_table(spark)
        )
        predictions = classify(SparseScorer(network), _filter_split(posts, TEST))
        results.append(predictions.withColumn("network", F.lit(name)))
    return _publish_test_results(
        outputs, "network", reduce(DataFrame.union, results), ["network"]
    )


def label_with_pretrained_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the post and the comment of every thread row with a pretrained encoder and network.

    Inference only: weights come from the ``encoder_vectors`` and ``sentiment_network`` tables.
    Confidence is the probability of the predicted class. Texts with no in-vocabulary words are
    labelled neutral.
    """
    tables = TableCatalog(spark, data_dir)
    model = _load_pretrained_model(tables)
    cleaner = build_word_cleaner(tables)
    corpus = load_post_corpus(tables).stored()

    def predict_sentiment(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
        scored = model.probabilities(df, keys)
        sentiment = predicted_class(F.col("probs")).alias(f"{prefix}_sentiment")
        return scored.select(
            *keys, sentiment, F.array_max("probs").alias(f"{prefix}_confidence")
        )

    def predict_post_sentiment(df: DataFrame) -> DataFrame:
        return predict_sentiment(
            cleaner.annotate(df, "content", words="words"), TEXT_KEY, "submission"
        )

    # Score each post once, regardless of how many comments it has.
    texts = materialize(corpus.texts(predict_post_sentiment))
    posts = corpus.per_document(texts.drop("copies"), texts)

    # Shuffle comments as cleaned text, which is much smaller than a vector. Partitioning by id lets
    # the vector lookup, aggregation and scoring run in the same task.
    id_cols = ["comment_id", "submission_id"]
    n_comments = texts.agg(F.sum("copies")).first()[0] or 0
    n_tasks = compute_task_count(
        n_comments, MIN_COMMENTS_PER_TASK, MAX_COMMENTS_PER_TASK
    )
    bodies = corpus.threads.select(*id_cols, "comment_body")
    cleaned = cleaner.annotate(bodies, "comment_body", cleaned="cleaned")
    repartitioned = deduplicate_comments(
        cleaned, "submission_id", "cleaned"
    ).repartition(n_tasks, *id_cols)
    comments = predict_sentiment(
        repartitioned.withColumn("words", split_words(F.col("cleaned"))),
        id_cols,
        "comment",
    )
    joined = posts.join(comments, "comment_id")
    return joined.select(
        "comment_id", "submission_id", *posts.columns[1:], *comments.columns[2:]
    )


def compare_sentiment_labellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the lexicon, the pretrained network and the classifier on the test posts.

    Returns one row per ``labeller`` and test post, with the positive-vs-rest ``score``, the ROC
    point at that threshold, and the AUC. Prefer the labeller with the highest AUC. Also writes
    the ROC curves with their AUCs.
    """
    tables = TableCatalog(spark, data_dir)
    key_cols = ["submission_id"]
    positive_index = CLASSES.index("positive")
    posts, _ = _encode_rated_posts(
        tables, build_sentiment_cleaner(tables), tone="lexicon"
    )
    with cached(_filter_split(posts, TRAIN).drop("words")) as train_df:
        if train_df.isEmpty():
            return create_local_dataframe(spark, [], _LABELLER_SCHEMA)
        classifier_scores = classify(
            fit_classifier(train_df, GRAM_PENALTY), _filter_split(posts, TEST)
        )
    pretrained_scores = _load_pretrained_model(tables).probabilities(
        _filter_split(posts, TEST), key_cols
    )
    score_cols = {
        "lexicon": F.col("lexicon").cast("double"),
        "pretrained": F.col("pretrained")[positive_index],
        "trained": F.col("probs")[positive_index],
    }
    projections = (
        {"labeller": F.lit(name), "score": score} for name, score in score_cols.items()
    )
    joined = classifier_scores.join(
        pretrained_scores.withColumnRenamed("probs", "pretrained"), key_cols
    )
    scored = materialize(union_projections(joined, [*key_cols, "actual"], projections))

    one_vs_rest = scored.withColumn("is_target", F.col("actual") == "positive")
    roc_points = curves.roc_curve_with_auc(one_vs_rest, ["labeller"])
    roc_points = OutputStore(spark, out_dir).write("labeller_roc_curves", roc_points)
    roc_points = roc_points.withColumnRenamed("threshold", "score")
    with_roc = salted_join(scored, roc_points, ["labeller", "score"], key_cols)
    return with_roc.select(
        "labeller", *key_cols, "actual", "score", "fpr", "tpr", "roc_area"
    )


def label_comments_with_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the classifier on rated posts and write the sentiment of every comment in the dump.

    Only the latest snapshot of each comment is used. Comments without words are labelled neutral
    with null confidence.
    """
    tables = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    cleaner = build_word_cleaner(tables)
    posts, vocabulary = _encode_rated_posts(tables, cleaner)
    with cached(_filter_split(posts, TRAIN).drop("words")) as train_df:
        if train_df.isEmpty():
            schema = (
                "comment_id bigint, n_words int, sentiment string, confidence double"
            )
            return outputs.write(
                "labelled_comments", create_local_dataframe(spark, [], schema)
            )
        model = fit_classifier(train_df, GRAM_PENALTY)

    snapshots = tables.read("post_comments").select(
        "comment_id", "retrieved_at", "body"
    )
    comments = cleaner.annotate(
        get_latest_records(snapshots, "comment_id"), "body", words="words"
    )
    words = F.col("words")
    labelled = classify(
        model, comments.withColumn("features", vocabulary.features(words))
    ).select(
        "comment_id",
        F.size(words).alias("n_words"),
        *_prediction_columns(words, F.col("probs")),
    )
    return outputs.write("labelled_comments", labelled)


def classify_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sentiment classifier on the training posts' embeddings and classify all embeddings.

    Unrated posts also get a prediction, with ``side`` set to ``unlabelled``.
    """
    tables = TableCatalog(spark, data_dir)
    posts = load_post_vectors(tables).join(
        _split_rated_posts(tables), "submission_id", "left"
    )
    side = F.coalesce("side", F.lit("unlabelled")).alias("side")
    posts = materialize(
        posts.select(
            "submission_id", side, "actual", array_to_vector("vector").alias("features")
        )
    )
    if _filter_split(posts, TRAIN).isEmpty():
        base_schema = (
            "submission_id bigint, side string, actual string, predicted string"
        )
        return create_local_dataframe(spark, [], f"{base_schema}, confidence double")
    predictions = classify(
        fit_classifier(_filter_split(posts, TRAIN), VECTOR_PENALTY), posts
    )
    return predictions.withColumn("confidence", F.array_max("probs")).drop(
        "features", "probs"
    )


def _load_ratings(tables: TableCatalog) -> DataFrame:
    labels = tables.read("post_labels").select(
        "submission_id", F.col("sentiment").alias("actual")
    )
    return labels.filter(F.col("actual").isin(*CLASSES))


def _split_rated_posts(tables: TableCatalog) -> DataFrame:
    """Return ``submission_id``, ``actual`` and ``side`` for rated posts that have thread rows."""
    thread_post_ids = tables.read("threads").select("submission_id").distinct()
    rated = _load_ratings(tables).join(thread_post_ids, "submission_id", "left_semi")
    return stratified_split(rated, "submission_id", "actual", SPLIT_SEED)


def _encode_rated_posts(
    tables: TableCatalog, cleaner: TextCleaner, tone: str | None = None
) -> tuple[DataFrame, NgramVocabulary]:
    """Encode the rated posts with an n-gram vocabulary fitted on the training set.

    Returns the posts with ``actual``, ``side``, ``words`` and ``features``, and the vocabulary.
    """
    rated = get_post_texts(tables.read("threads")).join(
        _split_rated_posts(tables), "submission_id"
    )
    cleaned = cleaner.annotate(rated, "content", words="words", tone=tone)
    posts = materialize(cleaned.drop("content"))
    vocabulary = NgramVocabulary.fit(_filter_split(posts, TRAIN), "words")
    return posts.withColumn("features", vocabulary.features(F.col("words"))), vocabulary


def _load_pretrained_model(tables: TableCatalog) -> PretrainedSentiment:
    return PretrainedSentiment.load(
        *map(tables.read, ("encoder_vectors", "sentiment_network"))
    )


def _filter_split(posts: DataFrame, side: str) -> DataFrame:
    return posts.filter(F.col("side") == side)


def _prediction_columns(words: Column, probs: Column) -> list[Column]:
    """Build the ``sentiment`` and ``confidence`` columns.

    A text without words gives the model no signal, so it defaults to neutral with null confidence.
    """
    has_words = F.size(words) > 0
    return [
        F.when(has_words, predicted_class(probs))
        .otherwise("neutral")
        .alias("sentiment"),
        F.when(has_words, F.array_max(probs)).alias("confidence"),
    ]


def _publish_test_results(
    outputs: OutputStore, prefix: str, predictions: DataFrame, by: list[str]
) -> DataFrame:
    output_cols = [*by, "submission_id", "actual", "predicted"]
    predictions = outputs.write(
        f"{prefix}_predictions", predictions.select(*output_cols, "probs")
    )
    scored = curves.expand_one_vs_rest(predictions, CLASSES, ["positive"], by)
    reports = {
        f"{prefix}_scores": evaluation.compute_classification_metrics(
            predictions, CLASSES, by
        ),
        f"{prefix}_confusion": evaluation.confusion_matrix(predictions, CLASSES, by),
        f"{prefix}_roc_curve": curves.roc_curve_with_auc(scored, by),
    }
    outputs.write_all(**reports)
    probabilities = (
        F.col("probs")[i].alias(f"p_{name}") for i, name in enumerate(CLASSES)
    )
    return predictions.select(*output_cols, *probabilities)
