"""Jobs that train word vectors, and project and cluster word and post vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.models.vectors import cache_vectors
from threadlens.models.word_vectors import WordVectors
from threadlens.plans.inputs import (
    POST_VECTOR_SIZE,
    load_post_corpus,
    materialize_post_terms,
    load_post_vectors,
)
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import TableCatalog

WORD_VECTOR_SIZE, EPOCHS = 3, 5
N_CLUSTERS, MAX_SWEPT_CLUSTERS = 6, 14


def word_vectors(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Train word vectors on the posts and return one for each term except the most frequent.

    Vectors have three dimensions and are trained to predict context terms within five positions.
    """
    return _expand_vector_columns(
        _get_vectors_for_projection(
            _initialize_word_vectors(TableCatalog(spark, data_dir)).train(epochs)
        )
    )


def continue_word_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = EPOCHS,
    more_epochs: int = EPOCHS,
) -> DataFrame:
    """Train word vectors in two consecutive stages, writing a snapshot after each.

    Returns one row per term and snapshot ``epoch``. Compare the snapshots to check convergence.
    """
    outputs = OutputStore(spark, out_dir)
    model = _initialize_word_vectors(TableCatalog(spark, data_dir))
    snapshots, epoch = [], 0
    for n_epochs in (epochs, more_epochs):
        model = model.train(n_epochs)
        epoch = epoch + n_epochs
        words = _get_vectors_for_projection(model).withColumn("epoch", F.lit(epoch))
        words = words.select("term", "epoch", "n_occurrences", "vector")
        snapshots.append(
            outputs.write(f"word_vectors_epoch_{epoch}", _expand_vector_columns(words))
        )
    return snapshots[0].unionByName(snapshots[1])


def cluster_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = N_CLUSTERS,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Project the posts' word vectors to two dimensions with PCA and cluster the result.

    Also writes the word vectors and their elbow curve.
    """
    outputs = OutputStore(spark, out_dir)
    model = _initialize_word_vectors(TableCatalog(spark, data_dir)).train(epochs)
    words = outputs.write("word_vectors", _get_vectors_for_projection(model))
    with cache_vectors(words, WORD_VECTOR_SIZE) as vectors:
        outputs.write("word_elbow_curve", vectors.elbow_curve(MAX_SWEPT_CLUSTERS))
        projected = words.withColumn(
            "vector", F.array(*vectors.principal_coordinates(2))
        )
    with cache_vectors(projected, 2) as vectors:
        clustered = vectors.cluster(k).assign(projected)
    word_map = clustered.select(
        "term",
        "n_occurrences",
        F.col("vector")[0].alias("x"),
        F.col("vector")[1].alias("y"),
        "cluster",
        F.col("centre")[0].alias("centre_x"),
        F.col("centre")[1].alias("centre_y"),
    )
    return outputs.write("word_map", word_map)


def vector_elbow_curve(
    spark: SparkSession, data_dir: str, max_k: int = MAX_SWEPT_CLUSTERS
) -> DataFrame:
    """Compute the post vectors' within-cluster sum of squares for 1 to ``max_k`` clusters.

    A good number of clusters is where ``cost`` stops falling steeply.
    """
    with cache_vectors(
        load_post_vectors(TableCatalog(spark, data_dir)), POST_VECTOR_SIZE
    ) as vectors:
        return vectors.elbow_curve(max_k)


def project_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the post vectors onto their first two principal components for plotting.

    Short or non-finite embeddings are excluded. Returns no rows if fewer than three vectors remain.
    """
    posts = load_post_vectors(TableCatalog(spark, data_dir))
    with cache_vectors(posts, POST_VECTOR_SIZE) as vectors:
        pc1, pc2 = vectors.principal_coordinates(2)
    projected = posts.select("submission_id", pc1.alias("pc1"), pc2.alias("pc2"))
    return projected if vectors.n_points >= 3 else projected.limit(0)


def cluster_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_CLUSTERS
) -> DataFrame:
    """Group the post vectors into ``k`` clusters, and write the centroids from the same fit.

    Returns each post's nearest cluster and squared distance to its centroid, using the best of
    three k-means fits.
    """
    posts = load_post_vectors(TableCatalog(spark, data_dir))
    with cache_vectors(posts, POST_VECTOR_SIZE) as vectors:
        clustering = vectors.cluster(k)
    assignments = clustering.assign(posts).select(
        "submission_id", "cluster", "squared_distance"
    )
    output_tables = OutputStore(spark, out_dir).write_all(
        post_clusters=assignments, cluster_centres=clustering.to_table(spark)
    )
    return output_tables["post_clusters"]


def _initialize_word_vectors(catalog: TableCatalog) -> WordVectors:
    return WordVectors.untrained(
        materialize_post_terms(catalog, load_post_corpus(catalog)), WORD_VECTOR_SIZE
    )


def _get_vectors_for_projection(model: WordVectors) -> DataFrame:
    """Exclude the most frequent term, which is used in training but would clutter a plot."""
    return model.vectors(drop_top=1)


def _expand_vector_columns(words: DataFrame) -> DataFrame:
    component_cols = {f"v{i + 1}": F.col("vector")[i] for i in range(WORD_VECTOR_SIZE)}
    return words.withColumns(component_cols).drop("vector")
