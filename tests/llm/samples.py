"""Helpers for building test corpora. All words, languages and benchmark items are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zé".split()

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "hash",
    "root",
    "lane",
    "rank",
    "kept",
    "cuts",
    "a.b",
)


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, n_sentences: int, words_per_sentence: int = 9
) -> str:
    sentences = (
        " ".join(words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(n_sentences)
    )
    return " ".join(sentences)


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy with ``n_edits`` random word insertions, deletions or substitutions."""
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[index : index + n_removed] = words(rng, n_added)
    return edited


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, including any AQE changes applied so far."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
