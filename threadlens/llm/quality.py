"""Document quality scoring with an additive model over text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.additive_model import AdditiveModel, BoostingConfig
from threadlens.llm.batches import slice_text_batches
from threadlens.llm.frames import select_id_and_text
from threadlens.llm.text_features import FEATURES, extract_features

MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Additive classifier over ``text_features.FEATURES``; ``tables`` exposes its lookup tables."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        boosting_config: BoostingConfig = BoostingConfig(),
    ) -> QualityClassifier:
        """Train on the binary ``quality`` column of ``labels``, joined on ``doc_id``.

        At most ``max_training_rows`` labelled documents are sampled by id hash. Features are
        extracted on the executors, so no text is collected to the driver. Labels that are null, are
        not 0 or 1, or match no document are ignored. Documents are deduplicated by id, keeping the
        lowest label. With no labels, every score is 0.5.
        """
        texts = select_id_and_text(docs)
        labelled = labels.select("doc_id", F.col("quality").cast("int"))
        labelled = labelled.filter(F.col("quality").isin(0, 1)).join(
            texts, "doc_id", "left_semi"
        )
        labelled = labelled.groupBy("doc_id").agg(F.min("quality").alias("quality"))
        sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        training_data = (
            texts.join(F.broadcast(sample), "doc_id")
            .mapInArrow(
                _extract_labelled_features,
                "doc_id long, quality int, features array<double>",
            )
            .dropDuplicates(["doc_id"])
            .toArrow()
            .sort_by("doc_id")
        )
        features = training_data["features"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, len(FEATURES))
        return cls(
            AdditiveModel.fit(
                features, training_data["quality"].to_numpy(), boosting_config
            )
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        model = self.model

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            scores = [
                model.probabilities(extract_features(batch["text"]))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality_score(text)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, preserving all columns.

        The score depends only on the text, so duplicate rows are kept or dropped together and null
        ids have no effect. Requires no shuffle.
        """
        return docs.filter(self.score(F.col("text")) >= min_score)

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contribution of each feature or feature pair, by name."""
        return {
            tuple(FEATURES[index] for index in term): table
            for term, table in self.model.tables.items()
        }


def _extract_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = pa.array(list(extract_features(batch["text"])))
        yield batch.select(["doc_id", "quality"]).append_column("features", features)
