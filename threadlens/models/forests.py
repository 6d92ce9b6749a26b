"""Random forest classifiers that predict the stock trend from the analytical table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.models.partitions import (
    repartition_deterministically,
    compute_task_count,
)
from threadlens.operators.joins import lookup_join
from threadlens.operators.ranking import with_running_totals
from threadlens.operators.rows import union_projections
from threadlens.operators.trend import AVERAGES, DAILY_COUNTS, GRAIN
from threadlens.session import cached, run_concurrently
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import create_local_dataframe
from threadlens.workspace import materialize

SEED = 529
# (number of trees, maximum depth) for each candidate forest.
FOREST_PARAMS = {"rf1": (100, 5), "rf2": (100, 10), "rf3": (500, 10)}

# Features placed before and after the one-hot encoded weekday in the feature vector.
_LEADING_FEATURES = ("comment_score",)
_TRAILING_FEATURES = ("volume", *DAILY_COUNTS, "comment_sentiment", *AVERAGES)
# These columns are rule-derived, with at most two and three distinct values respectively.
_INDEX_COLUMNS = {"stock_trend": "label_index", "comment_sentiment": "sentiment_index"}


class _ForestModel(RandomForestClassificationModel):
    """Random forest model that creates the Python wrappers for its trees lazily.

    PySpark 4.1 creates them eagerly on every fit, which for 500 trees takes longer than training.
    """

    @property
    def trees(self):
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class TrendCategoryEncoding:
    """Categorical encoding fitted on ``n_rows`` training rows, indexed by descending frequency.

    The weekday is free text in the input, so its ``n_weekdays`` distinct values stay in the
    ``weekdays`` lookup table, which maps each to its ``weekday_index``.
    """

    categories: dict[str, list[str]]
    weekdays: DataFrame
    n_weekdays: int
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> TrendCategoryEncoding:
        projections = (
            {"column": F.lit(name), "value": F.col(name)} for name in _INDEX_COLUMNS
        )
        counts_df = (
            union_projections(train_df, [], projections)
            .groupBy("column", "value")
            .count()
        )
        counts = sorted(counts_df.collect(), key=lambda row: (-row["count"], row.value))
        categories = {
            name: [row.value for row in counts if row.column == name]
            for name in _INDEX_COLUMNS
        }

        weekday_counts_df = train_df.groupBy("submission_weekday").count()
        ranked_df = with_running_totals(
            weekday_counts_df,
            [F.desc("count"), "submission_weekday"],
            {"place": F.lit(1)},
        )
        index = (F.col("place") - 1).alias("weekday_index")
        weekdays_df = materialize(ranked_df.select("submission_weekday", index))
        n_rows = sum(row["count"] for row in counts) // len(_INDEX_COLUMNS)
        return cls(categories, weekdays_df, weekdays_df.count(), n_rows)

    @property
    def n_weekday_slots(self) -> int:
        """Size of the one-hot weekday vector. The last category and unseen values are all zeros."""
        return max(self.n_weekdays - 1, 0)

    def feature_names(self) -> DataFrame:
        """Return each feature vector index (``slot``) with its ``feature`` name."""
        fixed_features = [
            *enumerate(_LEADING_FEATURES),
            *enumerate(
                _TRAILING_FEATURES, len(_LEADING_FEATURES) + self.n_weekday_slots
            ),
        ]
        weekdays_df = self.weekdays.filter(
            F.col("weekday_index") < self.n_weekday_slots
        ).select(
            (F.col("weekday_index") + len(_LEADING_FEATURES)).cast("int"),
            F.concat(F.lit("weekday_"), "submission_weekday"),
        )
        return create_local_dataframe(
            weekdays_df.sparkSession, fixed_features, "slot int, feature string"
        ).union(weekdays_df)

    @cached_property
    def stages(self) -> list[Transformer]:
        """Stages that add ``label_index`` and ``features``. Unseen values get the next index."""
        # Use one indexer per column: from_arrays_of_labels pads the shorter label lists, which
        # shifts the index assigned to unseen values.
        stages = [
            StringIndexerModel.from_labels(
                self.categories[name], name, index_col, handleInvalid="keep"
            )
            for name, index_col in _INDEX_COLUMNS.items()
        ]
        weekday_expr = f"least(weekday_index, {self.n_weekday_slots}) AS weekday_slot"
        # Treat sentiment as numeric: a forest rejects features with more categories than rows.
        sentiment_expr = "CAST(sentiment_index AS INT) AS sentiment_number"
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, {weekday_expr}, {sentiment_expr} FROM __THIS__"
            )
        )
        one_hot_cols = ["weekday_vector"] if self.n_weekday_slots else []
        if one_hot_cols:
            indices_df = self.weekdays.select(
                F.col("weekday_index").alias("weekday_slot")
            )
            encoder = OneHotEncoder(inputCols=["weekday_slot"], outputCols=one_hot_cols)
            stages.append(
                encoder.fit(
                    indices_df.withMetadata(
                        "weekday_slot", _nominal_metadata(self.n_weekdays)
                    )
                )
            )
        trailing_cols = [
            "sentiment_number" if name == "comment_sentiment" else name
            for name in _TRAILING_FEATURES
        ]
        assembler = VectorAssembler(
            inputCols=[*_LEADING_FEATURES, *one_hot_cols, *trailing_cols],
            outputCol="features",
        )
        return [*stages, assembler]

    def encode(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(
            _with_weekday_index(df, self.weekdays)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition analytical rows over many tasks, as forests are CPU-bound on small inputs."""
        return repartition_deterministically(
            df, GRAIN, compute_task_count(self.n_rows, least=500, most=500_000)
        )


@dataclass(frozen=True)
class TrendForestModel:
    """A fitted forest with the preprocessing needed to score unencoded analytical rows."""

    pipeline: PipelineModel
    weekdays: DataFrame

    @classmethod
    def load(cls, store: OutputStore, name: str) -> TrendForestModel:
        return cls(*store.load_model(name))

    def save(self, store: OutputStore, name: str) -> None:
        store.save_model(name, self.pipeline, self.weekdays)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_trend`` and ``p_up``, the probability of an upward trend."""
        labels = self.pipeline.stages[-1].getLabels()
        p_up = (
            vector_to_array("probability")[labels.index("up")]
            if "up" in labels
            else F.lit(0.0)
        )
        scored_df = self.pipeline.transform(_with_weekday_index(df, self.weekdays))
        return scored_df.select(*df.columns, "predicted_trend", p_up.alias("p_up"))


def fit_forests(
    train_df: DataFrame,
    encoding: TrendCategoryEncoding,
    names: Sequence[str],
    seed: int = SEED,
) -> dict[str, TrendForestModel]:
    """Fit the named forests in ``FOREST_PARAMS`` concurrently. Empty input yields no models."""
    if not encoding.n_rows:
        return {}
    encoded_df = encoding.spread(encoding.encode(train_df)).select(
        "features", "label_index"
    )
    labels = encoding.categories["stock_trend"]
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_trend", labels=labels
    )

    def fit_forest(name: str) -> TrendForestModel:
        n_trees, max_depth = FOREST_PARAMS[name]
        # Cache node IDs to avoid sending and traversing all trees at every level.
        forest = _Forest(
            labelCol="label_index",
            numTrees=n_trees,
            maxDepth=max_depth,
            seed=seed,
            cacheNodeIds=True,
        )
        pipeline = PipelineModel([*encoding.stages, forest.fit(examples_df), decoder])
        return TrendForestModel(pipeline, encoding.weekdays)

    # Declare two classes, even if training has only one or the indexer adds one for unseen values.
    with cached(
        encoded_df.withMetadata("label_index", _nominal_metadata(2))
    ) as examples_df:
        return dict(
            zip(names, run_concurrently(train_df.sparkSession, fit_forest, names))
        )


def feature_importances(
    forest: TrendForestModel | None, encoding: TrendCategoryEncoding
) -> DataFrame:
    """Return ranked impurity-based feature importances, or no rows if ``forest`` is None."""
    importances = (
        forest.pipeline.stages[-2].featureImportances.toArray().tolist()
        if forest
        else []
    )
    ranked_indices = sorted(
        range(len(importances)), key=lambda index: -importances[index]
    )
    rows = (
        (index, importances[index], rank)
        for rank, index in enumerate(ranked_indices, 1)
    )
    names_df = encoding.feature_names()
    importances_df = create_local_dataframe(
        names_df.sparkSession, rows, "slot int, importance double, rank int"
    )
    return names_df.join(importances_df, "slot")


def _with_weekday_index(df: DataFrame, weekdays_df: DataFrame) -> DataFrame:
    return lookup_join(df, weekdays_df, "submission_weekday", GRAIN, how="left")


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}
