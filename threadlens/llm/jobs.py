"""Jobs that run each corpus operator on a folder of tables with production settings."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import packing, sharding, training_order
from threadlens.llm.decontamination import find_leaks
from threadlens.llm.language import LanguageModel
from threadlens.llm.line_dedup import remove_similar_lines
from threadlens.llm.near_dedup import NearDedupConfig, find_near_duplicate_groups
from threadlens.llm.prefix_forest import PrefixForest
from threadlens.llm.quality import MIN_QUALITY_SCORE, QualityClassifier
from threadlens.llm.sentence_spans import remove_repeated_spans
from threadlens.llm.tokenizing import DocumentEncoder
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import scratch_scope, get_shared_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
N_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(TableCatalog(spark, folder).path(name))


def shard_corpus(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Partition documents into shards of similar byte size and return the assignments."""
    sharded = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards)
    return sharded.select(
        "doc_id",
        sharding.stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbors of embeddings whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PrefixForest.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier with a 20% holdout and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier ones and count the bytes removed per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_spans(docs).select(
        "doc_id", "text", removed_bytes.alias("removed_bytes")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the labels held out and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = QualityClassifier.fit(docs, labels.filter(~_is_held_out())).score(
        F.col("text")
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def strip_similar_lines(
    spark: SparkSession, data_dir: str, similarity: float = 0.8
) -> DataFrame:
    """Remove near-duplicates of earlier lines and count the lines removed per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_similar_lines(docs, similarity)


def pack_corpus(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return the packing manifest."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_file
    )


def build_packing_manifest(
    docs: DataFrame, capacity: int = 4096, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed position of each piece of ``docs``, with a checksum replacing token ids."""
    pieces = packing.split_into_pieces(docs, _load_encoder(tokenizer_file), capacity)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def write_token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sequence_length: int = 2048,
    key: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as binary token shards in shuffled order and return the shard index.

    ``out_dir`` defaults to a new subfolder of the shared folder.
    """
    encoder = _load_encoder(tokenizer_file)
    layout = training_order.ShardLayout(sequence_length, encoder.id_type(), key=key)
    docs = read_table(spark, data_dir, "documents")
    folder = out_dir or (get_shared_folder(spark) / f"token-shards-{uuid4().hex}").path
    with scratch_scope():
        sequences = training_order.concatenate_documents(docs, encoder, layout)
        return training_order.write_training_order(sequences, folder, layout)


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching item ids and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.collect_set("item_id"))
    leaks = find_leaks(docs, benchmark).groupBy("doc_id")
    leaks = leaks.agg(item_ids.alias("item_ids"), F.min("edits").alias("fewest_edits"))
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        leaks["fewest_edits"].isNotNull().alias("contaminated"),
        F.coalesce(leaks["item_ids"], F.array()).alias("item_ids"),
        leaks["fewest_edits"],
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Assign every document to a near-duplicate group and mark the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NearDedupConfig(similarity)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def _load_encoder(tokenizer_file: str | None) -> DocumentEncoder:
    """Load the given tokenizer, falling back to the default one in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return DocumentEncoder.from_file(path, END_OF_DOCUMENT_ID)
