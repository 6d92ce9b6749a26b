"""Tests for the keyed permutation and binary shard round trips."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    tokenizer_file,
    with_conflicting_columns,
)
from threadlens.llm.tokenizing import DocumentEncoder
from threadlens.llm.training_order import (
    ShardLayout,
    concatenate_documents,
    permute,
    read_training_order,
    write_training_order,
)

END_TOKEN_ID = 49407
LAYOUT = ShardLayout(sequence_length=64, sequences_per_shard=100, key=11)
SEQUENCES_SCHEMA = "sequence_id long, ids binary"


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.from_file(tokenizer_file(), END_TOKEN_ID)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4096, 4097])
def test_permute_maps_each_index_to_unique_slot(size):
    assert sorted(permute(np.arange(size), size, key=-5)) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    orders = [
        np.arange(10_000),
        *(permute(np.arange(10_000), 10_000, key) for key in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05


def test_round_trip_and_resume_from_offset(table, encoder, tmp_path):
    rng = random.Random(1)
    rows = [(n, generate_prose(rng, rng.randint(1, 6))) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_prose(rng, 1000)),
        (None, "no id"),
        rows[0],
    ]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, rows))
    sequences_df = concatenate_documents(
        docs_df, encoder, LAYOUT, documents_per_lane=50
    )
    index = sorted(write_training_order(sequences_df, str(tmp_path), LAYOUT).collect())
    records = list(read_training_order(str(tmp_path)))

    stream = np.concatenate([records[row.slot][: row.n_tokens] for row in index])
    recovered_docs = np.split(stream, np.flatnonzero(stream == END_TOKEN_ID)[:-1] + 1)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids = {
        n: (*tokenizer.encode(t or "", add_special_tokens=False).ids, END_TOKEN_ID)
        for n, t in rows
    }
    assert Counter(map(tuple, recovered_docs)) == Counter(token_ids[n] for n, _ in rows)
    assert sorted(row.slot for row in index) == list(range(len(records)))
    assert sum(row.n_tokens < 64 for row in index) <= 5

    shards = [path.read_bytes() for path in sorted(tmp_path.glob("shard-*.bin"))]
    assert {len(shard) for shard in shards[:-1]} == {100 * LAYOUT.stride}
    for row in index:
        assert (
            zlib.crc32(shards[row.shard][row.byte_offset :][: LAYOUT.stride])
            == row.record_crc32
        )
        assert set(records[row.slot][: row.n_tokens]) <= set().union(
            *map(token_ids.get, row.doc_ids)
        )
    assert np.array_equal(list(read_training_order(str(tmp_path), 257)), records[257:])

    rerun_df = concatenate_documents(
        docs_df.repartition(7), encoder, LAYOUT, documents_per_lane=50
    )
    assert sorted(rerun_df.collect()) == sorted(sequences_df.collect())


def test_pads_short_and_null_sequences_and_rejects_overwrite(table, tmp_path):
    layout = ShardLayout(sequence_length=2, pad_id=9)
    sequences_df = with_conflicting_columns(
        table(SEQUENCES_SCHEMA, [(0, b"\5\0"), (1, None)]), "slot"
    )
    index = sorted(write_training_order(sequences_df, str(tmp_path), layout).collect())
    records = list(read_training_order(str(tmp_path)))
    assert [records[row.slot].tolist() for row in index] == [[5, 9], [9, 9]]
    assert preserves_conflicting_columns(index)
    with pytest.raises(FileExistsError):
        write_training_order(sequences_df, str(tmp_path), layout)


@pytest.mark.parametrize("ids", [[0, 2], [0, 0, 2], [0, None]])
def test_rejects_non_contiguous_sequence_ids(table, tmp_path, ids):
    with pytest.raises(ValueError, match="sequence_id"):
        write_training_order(
            table(SEQUENCES_SCHEMA, [(n, b"") for n in ids]), str(tmp_path), LAYOUT
        )


def test_empty_input(table, encoder, tmp_path):
    sequences_df = concatenate_documents(table(DOCS_SCHEMA, []), encoder, LAYOUT)
    assert write_training_order(sequences_df, str(tmp_path), LAYOUT).collect() == []
    assert list(read_training_order(str(tmp_path))) == []
