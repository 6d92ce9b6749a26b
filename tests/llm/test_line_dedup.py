"""Test the line-level set-similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    apply_random_edits,
    get_final_plan,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from threadlens.llm import line_dedup
from threadlens.llm.frames import stored
from threadlens.llm.line_dedup import remove_similar_lines


def brute_force_line_dedup(texts, threshold):
    seen_sets, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            tokens = set(line.split())
            if not tokens or all(
                len(tokens & seen) < threshold * len(tokens | seen)
                for seen in seen_sets
            ):
                retained_lines.append(line)
            seen_sets.append(tokens)
        results.append(
            ("\n".join(retained_lines), text.count("\n") + 1 - len(retained_lines))
        )
    return results


def cleaned(table, texts, **options):
    docs = table(DOCS_SCHEMA, enumerate(texts, -3)).repartition(3)
    return [row[1:] for row in sorted(remove_similar_lines(docs, **options).collect())]


@pytest.mark.parametrize(
    ("similarity", "per_task"), [("0.5", 9999), ("0.8", 9999), ("0.8", 20)]
)
def test_matches_brute_force(table, similarity, per_task):
    rng = random.Random(7)
    common_words = words(rng, 8)
    base_lines = [
        words(rng, size) + rng.sample(common_words, 4)
        for size in (1, 5, 6, 14, 30, 30, 90, 400)
    ]

    def generate_line():
        base = rng.choice(base_lines)
        edited = apply_random_edits(rng, base, rng.randint(0, len(base) // 4))
        tokens = rng.choice(
            [edited, edited, rng.choices(common_words, k=rng.randint(0, 9))]
        )
        return rng.choice([" ", "  ", "\t"]).join(tokens) + rng.choice(["", "\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(200)
    ]
    actual = cleaned(
        table, texts, similarity=float(similarity), lines_per_task=per_task
    )
    assert actual == brute_force_line_dedup(texts, Fraction(similarity))


def test_matches_at_threshold_and_against_removed_lines_without_python_udfs(
    table, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        line_dedup, "stored", lambda df: plans.append(get_final_plan(df)) or stored(df)
    )
    texts = ["a b c d", "e d c b a\n\nx y z", "a b c d e f\nx y z w\nA B C D"]
    assert cleaned(table, texts) == [
        ("a b c d", 0),
        ("\nx y z", 1),
        ("x y z w\nA B C D", 1),
    ]
    forbidden_nodes = ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    assert plans and not any(node in plan for plan in plans for node in forbidden_nodes)


def test_handles_edge_case_rows(table):
    long_line = " ".join(f"w{n}" for n in range(50_000))
    many_lines = "\n".join(f"v{n}" for n in range(50_000))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "a b"),
        (4, "a b"),
        (None, "a b"),
        (5, long_line),
    ]
    docs = table(
        DOCS_SCHEMA,
        [*unchanged_rows, (6, "b a"), (7, f"{many_lines}\n{long_line} more")],
    )
    docs = with_conflicting_columns(docs, "lines", "removed_lines")
    result = remove_similar_lines(docs).collect()
    expected = [*((*row, 0) for row in unchanged_rows), (6, "", 1), (7, many_lines, 1)]
    assert Counter((*row[:2], row.removed_lines) for row in result) == Counter(expected)
    assert preserves_conflicting_columns(result)


def test_handles_empty_input(table):
    assert remove_similar_lines(table(DOCS_SCHEMA, [])).collect() == []
