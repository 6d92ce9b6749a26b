"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    apply_random_edits,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from threadlens.llm import near_dedup
from threadlens.llm.components import connected_components
from threadlens.llm.hyperminhash import (
    ShingleSets,
    estimate_jaccard,
    expected_collisions,
)
from threadlens.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_groups(texts, threshold_pct):
    token_lists = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in token_lists
    ]
    roots = np.arange(len(shingle_sets))
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            if 100 * len(shingles & shingle_sets[j]) >= threshold_pct * len(
                shingles | shingle_sets[j]
            ):
                roots[roots == max(roots[[i, j]])] = min(roots[[i, j]])
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize("size", [60, 600, 30_000])
def test_sketches_estimate_jaccard_similarity(size):
    texts = [
        make_numbered_words(shift, shift + size)
        for shift in (0, 0, size // 9, size // 3, size)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), width=1)
    registers = shingle_sets.registers()
    estimates, _ = estimate_jaccard(
        registers[0], registers[1:], size, shingle_sets.sizes()[1:]
    )
    assert estimates == pytest.approx([1, 0.8, 0.5, 0], abs=0.08)


def test_register_collisions_match_expected_count():
    shingle_sets = ShingleSets.of(
        pa.array([make_numbered_words(n * 900, n * 900 + 900) for n in range(300)]), 1
    )
    registers = shingle_sets.registers()
    collisions = (registers[:, None] == registers[None]) & (registers != 0)
    mean_collisions = collisions.sum(axis=2)[np.triu_indices(300, 1)].mean()
    assert expected_collisions(900, np.array([900])) == pytest.approx(
        [mean_collisions], rel=0.1
    )


def test_matches_brute_force_on_chains_and_large_group_near_threshold(table):
    rng = random.Random(1)
    group_base = words(rng, 150)
    chain = [words(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    token_lists = (
        [apply_random_edits(rng, group_base, rng.randint(1, 5)) for _ in range(150)]
        + chain
        + chain[:10]
    )
    for size in (3, 6, 11, 30, 60, 100, 300) * 4:
        base = words(rng, size)
        token_lists += [
            base,
            base + words(rng, 1),
            apply_random_edits(rng, base, 1),
            apply_random_edits(rng, base, 2),
        ]
    texts = [" ".join(tokens) for tokens in rng.sample(token_lists, len(token_lists))]
    groups = find_near_duplicate_groups(
        table(DOCS_SCHEMA, enumerate(texts)), NearDedupConfig(0.85, block_rows=20)
    )
    assert sorted(groups.collect()) == brute_force_groups(texts, 85)


def test_bucket_of_templated_documents_avoids_all_pairs_comparison(table, monkeypatch):
    rng = random.Random(2)
    tile_counts = []
    original_links = near_dedup._links
    template = words(rng, 100)
    token_lists = [template + words(rng, 25) for _ in range(600)]
    texts = [" ".join(tokens) for tokens in [*token_lists, token_lists[7][:-3]]]

    def spy_on_links(tiles, *args):
        tile_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_on_links)
    groups = find_near_duplicate_groups(
        table(DOCS_SCHEMA, enumerate(texts)), NearDedupConfig(0.85, block_rows=20)
    )
    assert sorted(groups.collect()) == brute_force_groups(texts, 85)
    assert len(tile_counts) == 2 and tile_counts[1] < 100


def test_handles_edge_case_rows_and_threshold_boundary(table):
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two\x0bWORDS ", 1, 4),
        (4, "Two\x0bWORDS ", 1, 4),
        (5, "two words", 1, 4),
        (None, "two words", 1, None),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, make_numbered_words(0, 24), 20, 8),
        (9, make_numbered_words(0, 20), 16, 8),
        (10, make_numbered_words(5, 24), 15, 10),
        (11, make_numbered_words(0, 700_000), 699_996, -12),
        (-12, make_numbered_words(50_000, 750_000), 699_996, -12),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [case[:2] for case in cases]), "component_id"
    )
    expected = [(doc_id, size, root, doc_id == root) for doc_id, _, size, root in cases]
    assert Counter(find_near_duplicate_groups(docs).collect()) == Counter(expected)
    deduped_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        row[0] for row in expected if row[3]
    )
    assert preserves_conflicting_columns(deduped_rows)


def test_handles_empty_input(table):
    assert find_near_duplicate_groups(table(DOCS_SCHEMA, [])).collect() == []


def test_connected_components_on_chain_and_star_graphs(table):
    edges = (
        [(n + 1, n) for n in range(40)]
        + [(999, n) for n in range(100, 150)]
        + [(77, 77)]
    )
    expected = dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )
    assert (
        dict(connected_components(table("a long, b long", edges)).collect()) == expected
    )
