"""Tests for tokenisation, layout planning and sequence packing."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    tokenizer_file,
    with_conflicting_columns,
)
from threadlens.llm import tokenizing
from threadlens.llm.length_patterns import (
    best_fit_decreasing,
    fit_repeats,
    plan_layouts,
)
from threadlens.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from threadlens.llm.tokenizing import DocumentEncoder

FRAGMENTS = [*"aZéΣİ9'.<́  \x1c\x00漢😀 \t\r\n\x0b", "'s", "the", "^", "<|endoftext|>"]


def count_sequences(layouts):
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 2000)
    encoder = DocumentEncoder.from_file(tokenizer_file(name), end_id=1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(1)
    for _ in range(60):
        fragments = rng.sample(FRAGMENTS, 16)
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(40)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50) | st.integers(1, 10**12)))
def test_plan_allocates_each_piece_exactly_once(histogram):
    allocated = Counter()
    for parts, repeats in plan_layouts(histogram, 40):
        assert repeats > 0 and 0 < sum(length * count for length, count in parts) <= 40
        for length, count in parts:
            allocated[length] += count * repeats
    assert allocated == histogram


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = {40: 1000, 30: 2000}
    assert fit_repeats(histogram, 100) == pytest.approx({(40, 30, 30): 1000})
    assert count_sequences(plan_layouts(histogram, 100)) == 1000
    assert count_sequences(best_fit_decreasing(histogram, 100)) == 1167


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = (
        np.random.default_rng(2).lognormal(4.6, 0.8, 50_000).clip(1, 512).astype(int)
    )
    n_sequences = count_sequences(plan_layouts(Counter(lengths.tolist()), 512))
    assert n_sequences <= 1.003 * math.ceil(lengths.sum() / 512)


def test_documents_round_trip_through_packed_sequences(table):
    rng = random.Random(3)
    rows = [
        (n, generate_prose(rng, rng.randint(1, 4), rng.randint(1, 9)))
        for n in range(200)
    ]
    rows += [(n, "the same") for n in range(200, 300)]
    rows += [
        (300, None),
        (301, ""),
        (302, generate_prose(rng, 3000)),
        (None, "no id"),
        rows[0],
    ]
    encoder = DocumentEncoder.from_file(tokenizer_file(), end_id=1)
    pieces_df = split_into_pieces(
        with_conflicting_columns(table(DOCS_SCHEMA, rows), "length"), encoder, 128
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 128, pieces_per_salt=30
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    def read_piece(row):
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        return row.doc_id, row.piece, row.start, tuple(ids)

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        starts = range(0, len(ids), 128)
        expected.update(
            (doc_id, start // 128, start, ids[start : start + 128]) for start in starts
        )
    assert Counter(
        map(read_piece, pieces)
    ) == expected and preserves_conflicting_columns(pieces)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= 1.01 * sum(row.length for row in pieces) / 128


def test_pieces_with_invalid_lengths_are_unassigned(table):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]
    packed_df = pack_pieces(table("doc_id long, piece int, length int", rows), 8)
    assert [row[3:] for row in sorted(packed_df.collect())] == [(None, None)] * 3 + [
        (0, 0)
    ]


def test_empty_input(table):
    encoder = DocumentEncoder.from_file(tokenizer_file(), end_id=1)
    assert (
        pack_pieces(split_into_pieces(table(DOCS_SCHEMA, []), encoder, 8), 8).collect()
        == []
    )
