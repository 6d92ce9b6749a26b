"""Test the corpus jobs and pipeline on sample tables and synthetic cases."""

import os
import random
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows, read_output_table
from tests.llm.samples import (
    preserves_conflicting_columns,
    generate_prose,
    tokenizer_file,
    with_conflicting_columns,
)
from threadlens import cli
from threadlens.llm import jobs, sql
from threadlens.llm.frames import broadcast_with_code, stored
from threadlens.llm.tokenizing import DocumentEncoder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.group_near_duplicates, sql.NEAR_DUPLICATE_GROUPS, id="documents"
        ),
        pytest.param(
            jobs.strip_similar_lines, sql.TEXTS_WITHOUT_SIMILAR_LINES, id="lines"
        ),
    ],
)
def test_deduplication_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            job(spark, medium_dir), connection.execute(statement).fetchall()
        )


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    cli.main(["shard_corpus", small_dir, str(tmp_path), "--shards", "3"], [jobs])
    assert set(read_output_table(spark, tmp_path, "shard_corpus").shard) == {0, 1, 2}


def test_broadcast_model_works_without_package_installed(spark, tmp_path):
    broadcast = broadcast_with_code(
        spark, DocumentEncoder.from_file(tokenizer_file(), end_id=1)
    )
    script = "import pickle, pyarrow as pa; pickle.load(open(0, 'rb')).encode(pa.array(['word']))"
    isolated_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    payload = Path(broadcast._path).read_bytes()
    subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        env=isolated_env,
        check=True,
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = jobs.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        jobs.identify_languages(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = jobs.read_table(spark, medium_dir, "labels")
    rows = (
        jobs.score_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95


def test_nearest_neighbour_recall_on_sample_embeddings(spark, medium_dir):
    rows = sorted(jobs.read_table(spark, medium_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    expected = {
        (q, n) for q in range(0, len(vectors), 20) for n in np.argsort(-scores[q])[:20]
    }
    actual = set(
        jobs.nearest_embeddings(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_shards_list_every_document_with_its_checksum(spark, small_dir):
    docs = jobs.read_table(spark, small_dir, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    rows = jobs.shard_corpus(spark, small_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(16))


def test_packing_and_token_shards_have_equal_token_counts(spark, small_dir):
    packed_total = jobs.pack_corpus(spark, small_dir).agg(F.sum("length")).first()
    assert (
        jobs.write_token_shards(spark, small_dir).agg(F.sum("n_tokens")).first()
        == packed_total
    )


@pytest.fixture
def write_corpus(table, tmp_path):
    def write(texts, labels, items):
        rows = [(n, text, None, "web", len(text or "")) for n, text in texts]
        tables = {
            "documents": with_conflicting_columns(
                table(DOCUMENTS_SCHEMA, rows), "removed_lines"
            ),
            "labels": table("doc_id long, quality int", labels),
            "benchmark": table("item_id long, text string", items),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_documents(spark, write_corpus):
    rng = random.Random(1)
    texts = {n: "\n".join(generate_prose(rng, 3) for _ in range(3)) for n in range(40)}
    texts |= {
        40: None,
        41: "",
        42: generate_prose(rng, 20_000),
        None: generate_prose(rng, 9),
    }
    clean_ids = set(texts)
    # The spam and the benchmark item are synthetic test data.
    spam = {n: f"BUY{n}!! " * n for n in range(100, 130)}
    item = generate_prose(rng, 2)
    texts |= spam | {
        200: texts[0],
        201: generate_prose(rng, 5) + "\n" + texts[1].splitlines()[0],
        202: texts[2].replace("\n", " "),
        203: f"{generate_prose(rng, 4)} {item} {generate_prose(rng, 4)}",
    }
    labels = [(n, int(n in clean_ids)) for n in [*clean_ids, *spam]]
    input_dir = write_corpus(
        [*texts.items(), (5, texts[5])], labels, [(1, item), (2, None)]
    )

    docs = jobs.read_table(spark, input_dir, "documents")
    expected_ids = set(texts)
    input_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(spam), {200}, {202}, {203}]
    ):
        docs, expected_ids = (
            stored(stage(spark, docs, input_dir)),
            expected_ids - dropped_ids,
        )
        rows = docs.collect()
        assert {row.doc_id for row in rows} == expected_ids
        assert docs.dtypes == input_dtypes and preserves_conflicting_columns(rows)
    texts[201] = texts[201].splitlines()[0]
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, input_dir).collect()
    } == expected_ids


def test_pipeline_handles_empty_tables(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [], [])).collect() == []
