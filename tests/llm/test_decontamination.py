"""Test benchmark leak detection against a reference dynamic-programming edit distance."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    DOCS_SCHEMA,
    apply_random_edits,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from threadlens.llm.decontamination import drop_contaminated, find_leaks
from threadlens.llm.edit_embedding import WalkFamily, infix_distance

ITEMS_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = "What colour is the seventh moon of Zorvath, and why?"


def reference_infix_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_infix_distance(pattern, text)


def test_walk_keys_match_shifted_windows_but_not_unrelated_windows():
    symbols = (
        np.random.default_rng(1).integers(1, 1 << 63, (2, 500, 41)).astype(np.uint64)
    )
    walks = WalkFamily.calibrated(width=40, edits=8, recall=0.99, seed=0)
    keys = walks.keys(symbols[0, :, :40])
    assert (keys == walks.keys(symbols[0, :, 1:])).any(axis=1).all()
    assert not (keys == walks.keys(symbols[1, :, :40])).any()


def test_finds_edited_items_with_exact_edit_distance(table):
    rng = random.Random(2)
    items = [words(rng, size) for size in (5, 7, 11, 14, 21, 32, 47, 64, 65, 150)]
    texts, expected = [], set()
    for doc_id in range(600):
        item_id = doc_id % len(items)
        size = len(items[item_id])
        edited_item = apply_random_edits(
            rng, items[item_id], rng.choice([0, size // 10, size // 5, size // 3])
        )
        texts.append(
            words(rng, rng.choice([0, 3, 40]))
            + edited_item
            + words(rng, rng.choice([0, 3, 40]))
        )
        if (
            distance := reference_infix_distance(items[item_id], texts[-1])
        ) <= size // 5:
            expected.add((doc_id, item_id, distance, size))
    docs = table(DOCS_SCHEMA, enumerate(map(" ".join, texts)))
    benchmark = table(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    leaks = set(find_leaks(docs, benchmark, bytes_per_scan=1500).collect())
    assert {leak for leak in expected if leak[2] == 0} <= leaks <= expected
    assert len(leaks) >= 0.99 * len(expected)


def test_handles_edge_case_rows(table):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "the seventh moon"),
        (6, "?"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM[:26]),
        (4, BENCHMARK_ITEM[26:]),
    ]
    contaminated_rows = [
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (6, "so " * 2 * 10**6 + f"({BENCHMARK_ITEM.upper()})"),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, clean_rows + contaminated_rows), "item_id", "leaking"
    ).coalesce(1)
    benchmark = with_conflicting_columns(table(ITEMS_SCHEMA, items), "doc_id")
    leaks = find_leaks(docs, benchmark).collect()
    assert len(leaks) == 6 and set(leaks) == {
        (d, i, 0, 10) for d in (5, 6, None) for i in (1, 2)
    }
    result = drop_contaminated(docs, benchmark).collect()
    assert sorted(
        row[:2] for row in result
    ) == clean_rows and preserves_conflicting_columns(result)


def test_handles_empty_tables_and_batches_without_words(table):
    assert (
        find_leaks(
            table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            table(DOCS_SCHEMA, [(1, None)]), table(ITEMS_SCHEMA, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            table(DOCS_SCHEMA, [(1, BENCHMARK_ITEM)]), table(ITEMS_SCHEMA, [])
        ).collect()
        == []
    )


def test_large_benchmark_with_shared_vocabulary_has_no_false_positives(table):
    rng = random.Random(3)
    vocabulary = words(rng, 300)
    items = [rng.choices(vocabulary, k=rng.randint(12, 70)) for _ in range(3000)]
    texts = [rng.choices(vocabulary, k=200) for _ in range(200)]
    for doc_id in range(0, 200, 4):
        texts[doc_id][90:90] = apply_random_edits(
            rng, items[doc_id], len(items[doc_id]) // 10
        )
    docs = table(DOCS_SCHEMA, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs, table(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    ).collect()
    assert sorted(row[:2] for row in leaks) == [(n, n) for n in range(0, 200, 4)]
