"""Pack tokenised documents into as few fixed-size training sequences as possible.

Only documents longer than a sequence are split. ``length_patterns`` plans which lengths to combine
once, from the length histogram. Each piece is then assigned a position by its rank among pieces of
the same length, so the packing is global even though each task only sees its own partition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
    to_binary,
)
from threadlens.llm.frames import (
    floor_div,
    select_id_and_text,
    nest_columns,
    broadcast_with_code,
    stored,
    unnest_columns,
)
from threadlens.llm.length_patterns import PackingLayout, plan_layouts
from threadlens.llm.tokenizing import DocumentEncoder
from threadlens.sources.tables import create_local_dataframe

# Lengths with at least this many pieces are salted across several partitions for ranking.
PIECES_PER_SALT = 16

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_RUNS_SCHEMA = "length long, first_rank long, stop_rank long, copies long, sequence long, offset long"


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenise each text in full and split it every ``capacity`` tokens.

    Returns ``doc_id``, a 0-based ``piece`` index, ``start`` and ``length`` in tokens, and the token
    ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only
    the end token. Duplicate rows and rows with a null id are split too. Other columns are ignored.
    """
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_salt: int = PIECES_PER_SALT
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Pieces of equal length are
    assigned in an order determined by their ids, so the result does not depend on partitioning.
    Duplicate pieces each get their own position. A piece whose length is null, below 1 or above
    ``capacity`` gets nulls. Empty input returns an empty result. Existing ``sequence_id`` and
    ``offset`` columns are overwritten and all other columns are preserved.
    """
    spark = pieces.sparkSession
    rows = stored(nest_columns(pieces, length=F.col("length").cast("long")))
    valid_rows = rows.filter(F.col("length").between(1, capacity))
    histogram = dict(valid_rows.groupBy("length").count().collect())
    runs = create_local_dataframe(
        spark, _iter_rank_ranges(plan_layouts(histogram, capacity)), _RUNS_SCHEMA
    )

    ranked = _rank_within_length(rows, histogram, pieces_per_salt)
    in_run = (ranked["rank"] >= runs["first_rank"]) & (
        ranked["rank"] < runs["stop_rank"]
    )
    assigned = ranked.join(
        F.broadcast(runs), (ranked["length"] == runs["length"]) & in_run, "left"
    )
    rank_in_run = ranked["rank"] - runs["first_rank"]
    return unnest_columns(
        assigned,
        sequence_id=runs["sequence"] + floor_div(rank_in_run, runs["copies"]),
        offset=runs["offset"] + rank_in_run % runs["copies"] * runs["length"],
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    part = F.struct("offset", "doc_id", "ids")
    sequences = packed_pieces.dropna(subset=["sequence_id"]).groupBy("sequence_id")
    sequences = sequences.agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _iter_rank_ranges(layouts: Sequence[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range, first sequence id and offset for each part of each layout."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for parts, repeats in layouts:
        offset = 0
        for length, copies in parts:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, sequence_id, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def _rank_within_length(
    df: DataFrame, histogram: Mapping[int, int], pieces_per_salt: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to mitigate skew.

    Both the size of a salt bucket and the number of buckets, whose sizes are summed in a single
    task, grow only as the square root of the length's count.
    """
    salt_counts = [
        (length, math.isqrt(count // pieces_per_salt) + 1)
        for length, count in histogram.items()
    ]
    salts = create_local_dataframe(
        df.sparkSession, salt_counts, "length long, salts long"
    )
    piece_hash = F.xxhash64("row.doc_id", "row.piece")
    salt = F.coalesce(F.pmod(piece_hash, "salts"), piece_hash)
    salted = df.join(F.broadcast(salts), "length", "left").withColumn("salt", salt)

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    starts = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("start", running_total - F.col("count"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("start") + F.row_number().over(salt_window) - 1
    joined = salted.join(starts, ["length", "salt"], "left")
    return joined.select("row", "length", rank.alias("rank"))
