"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. See each operator's docstring for how it
handles null, empty, duplicate and very long rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.decontamination import drop_contaminated
from threadlens.llm.frames import stored, unique_column_name
from threadlens.llm.jobs import build_packing_manifest, read_table
from threadlens.llm.line_dedup import remove_similar_lines
from threadlens.llm.near_dedup import drop_near_duplicates
from threadlens.llm.quality import QualityClassifier
from threadlens.workspace import drop_materialized, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Documents that were already blank are kept.
    """
    count_col = unique_column_name(docs, "removed_lines")
    is_modified = F.col(count_col) > 0
    deduped_df = remove_similar_lines(docs, count_as=count_col).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(count_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet in the shared directory."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_df, docs = docs, retain(stored(stage(spark, docs, sf_dir)))
        if previous_df is not source_df:
            drop_materialized(previous_df)
    return docs
