"""MLlib PCA and k-means over a ``vector`` column of fixed-length arrays."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.models.partitions import compute_task_count
from threadlens.session import cached, run_concurrently
from threadlens.sources.tables import create_local_dataframe

MAX_ITERATIONS = 100
# K-means stops when no centre moves more than this fraction of the vectors' RMS distance from their
# mean. The cost converges long before the centres do, so the elbow curve uses a looser tolerance.
CENTRE_TOLERANCE, COST_TOLERANCE = 0.002, 0.02


@dataclass(frozen=True)
class KMeansResult:
    """The cluster centres of one k-means fit."""

    centres: list[list[float]]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each vector's nearest ``cluster``, its ``centre`` and the ``squared_distance``."""
        centres = F.lit(self.centres).cast("array<array<double>>")
        distances = F.transform(
            centres, lambda centre: _squared_distance(F.col("vector"), centre)
        )
        min_distance = F.array_min("_distances")
        cluster = (F.array_position("_distances", min_distance) - 1).cast("int")
        output_cols = {
            "cluster": cluster,
            "centre": F.get(centres, cluster),
            "squared_distance": min_distance,
        }
        return (
            rows.withColumn("_distances", distances)
            .withColumns(output_cols)
            .drop("_distances")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, enumerate(self.centres), "cluster int, centre array<double>"
        )


@dataclass(frozen=True)
class CachedVectors:
    """Vectors cached for repeated fits. Create with the ``cache_vectors`` context manager."""

    points: DataFrame
    n_points: int
    mean: list[float]
    total_cost: float

    def principal_coordinates(self, k: int) -> list[Column]:
        """Project the mean-centred ``vector`` onto the top ``k`` principal components.

        To make signs deterministic, each component's largest-magnitude entry is made positive.
        """
        if self.n_points < 2:
            return [F.lit(0.0)] * k
        components = PCA(k=k, inputCol="features").fit(self.points).pc.toArray().T
        centred = F.zip_with("vector", F.lit(self.mean), lambda x, mean: x - mean)
        oriented = (pc * np.sign(pc[np.argmax(np.abs(pc))]) for pc in components)
        return [
            _array_sum(F.zip_with(centred, F.lit(pc), lambda x, y: x * y))
            for pc in oriented
        ]

    def cluster(self, k: int, restarts: int = 3, seed: int = 1) -> KMeansResult:
        """Return the lowest-cost k-means restart, capping ``k`` at the distinct vector count."""
        k = self._n_distinct(up_to=k)
        if k < 2:
            return KMeansResult([self.mean] * k)
        models = run_concurrently(
            self.points.sparkSession,
            lambda restart: self._k_means(k, seed + restart, CENTRE_TOLERANCE),
            range(restarts),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return KMeansResult([centre.tolist() for centre in best_model.clusterCenters()])

    def elbow_curve(self, max_k: int, seed: int = 1) -> DataFrame:
        """Return the within-cluster sum of squares (``cost``) for 1 to ``max_k`` clusters."""

        def compute_cost_row(k: int) -> tuple[int, int, float, float]:
            model = self._k_means(k, seed, COST_TOLERANCE) if k > 1 else None
            cost = model.summary.trainingCost if model else self.total_cost
            return k, self.n_points, self.total_cost, cost

        spark = self.points.sparkSession
        rows = run_concurrently(
            spark, compute_cost_row, range(1, self._n_distinct(up_to=max_k) + 1)
        )
        return create_local_dataframe(
            spark, rows, "k int, n_vectors bigint, total_cost double, cost double"
        )

    def _n_distinct(self, up_to: int) -> int:
        # A capped count needs only a few distinct hashes per task, so no vectors are shuffled.
        return (
            self.points.select(F.xxhash64("features")).distinct().limit(up_to).count()
        )

    def _k_means(self, k: int, seed: int, tolerance: float) -> KMeansModel:
        rms_distance = (self.total_cost / self.n_points) ** 0.5
        k_means = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=tolerance * rms_distance
        )
        model = k_means.fit(self.points)
        if len(model.clusterCenters()) < k:
            # With many duplicate vectors, the default two init steps can find too few centres.
            model = k_means.setInitSteps(k).fit(self.points)
        return model


@contextmanager
def cache_vectors(rows: DataFrame, size: int) -> Iterator[CachedVectors]:
    """Cache the ``vector`` column of ``rows``. Each vector must hold ``size`` finite values."""
    with cached(rows.select("vector")) as vectors_df:
        elements = [F.col("vector")[index] for index in range(size)]
        n_points, mean, variances = vectors_df.agg(
            F.count("*"),
            F.array(*map(F.avg, elements)),
            F.array(*map(F.var_pop, elements)),
        ).first()
        # K-means runs many short iterations, so coalesce small datasets into few partitions.
        n_tasks = compute_task_count(n_points, least=20_000, most=2_000_000)
        points_df = vectors_df.select(
            array_to_vector("vector").alias("features")
        ).coalesce(n_tasks)
        yield CachedVectors(
            points_df, n_points, mean, n_points * sum(variances) if n_points else 0.0
        )


def _squared_distance(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
