"""Write token sequences to binary shards in training order.

A keyed Feistel permutation (Black and Rogaway, 2002) assigns each sequence a global position, its
slot, without a sort or a table of random numbers. Consecutive slots form a shard, a file of
fixed-width records, so a trainer reads sequentially and can resume at any slot with one seek.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.folders import Folder
from threadlens.llm.batches import (
    GOLDEN_GAMMA,
    matrix_to_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from threadlens.llm.frames import (
    floor_div,
    select_id_and_text,
    nest_columns,
    broadcast_with_code,
    stored,
    unnest_columns,
)
from threadlens.llm.tokenizing import DocumentEncoder

FEISTEL_ROUNDS = 6
DOCUMENTS_PER_LANE = 1024
# Caps the broadcast table of lane offsets. Past this limit lanes get larger, but they are streamed.
MAX_LANES = 1 << 20
# Large enough to tokenize a typical lane in one batch, so each distinct word is looked up once.
LANE_SLICE_BYTES = 6 << 20
MANIFEST_FILE = "manifest.json"

_SEQUENCES_SCHEMA = (
    "lane int, number long, n_tokens int, doc_ids array<long>, ids binary"
)


@dataclass(frozen=True)
class ShardLayout:
    """Storage format of a shard folder. Short sequences are padded with ``pad_id``."""

    sequence_length: int = 2048
    id_type: str = "<u2"
    pad_id: int = 0
    sequences_per_shard: int = 8192
    key: int = 0

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize


def permute(indexes: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indexes`` through the permutation of ``range(size)`` determined by ``key``.

    The Feistel network's domain size is a power of four. Out-of-range results are permuted again
    until they are below ``size`` (cycle walking), which takes under four iterations on average.
    """
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    seed = mix64(np.array([key % (1 << 64)], np.uint64))
    round_keys = mix64(
        seed + GOLDEN_GAMMA * np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
    )
    slots = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def concatenate_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    layout: ShardLayout,
    documents_per_lane: int = DOCUMENTS_PER_LANE,
) -> DataFrame:
    """Tokenize and concatenate all documents, then chunk them into fixed-length sequences.

    Returns ``sequence_id`` (consecutive from 0), ``n_tokens``, and the sequence's ``doc_ids`` and
    token ``ids``. Documents are hashed into buckets (lanes) and sorted by hash within each, so
    sources are mixed and the result does not depend on partitioning. Only the last sequence of a
    lane is padded.

    No tokens are dropped: a long text spans several sequences, and a null or empty text produces
    only the end id. Duplicate rows and rows with a null id are processed like any other. Empty
    input returns no sequences. Other columns are ignored.
    """
    if not np.can_cast(encoder.id_type(), layout.id_type):
        raise ValueError(f"The tokenizer's ids do not fit the type {layout.id_type}")
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)
    n_lanes = min(max(math.ceil(docs.count() / documents_per_lane), 1), MAX_LANES)

    def chunk_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, lane_batches in _group_sorted_batches(
            slice_text_batches(batches, LANE_SLICE_BYTES), "lane"
        ):
            yield from _LaneChunker(lane, layout).sequences(
                lane_batches, broadcast_encoder.value
            )

    doc_hash = F.xxhash64("doc_id", "text")
    bucketed = select_id_and_text(docs).withColumn("turn", doc_hash)
    bucketed = bucketed.withColumn("lane", F.pmod("turn", F.lit(n_lanes)).cast("int"))
    sorted_docs = bucketed.repartition("lane").sortWithinPartitions(
        "lane", "turn", "doc_id"
    )
    sequences = stored(
        sorted_docs.mapInArrow(chunk_lanes, _SEQUENCES_SCHEMA), "zstd", LANE_SLICE_BYTES
    )

    offset = F.sum("count").over(Window.orderBy("lane")) - F.col("count")
    lane_offsets = (
        sequences.groupBy("lane").count().select("lane", offset.alias("first"))
    )
    sequence_id = (F.col("first") + F.col("number")).alias("sequence_id")
    with_offsets = sequences.join(F.broadcast(stored(lane_offsets)), "lane")
    return with_offsets.select(sequence_id, "n_tokens", "doc_ids", "ids")


def write_training_order(
    sequences: DataFrame, folder: str, layout: ShardLayout, n_passes: int = 2
) -> DataFrame:
    """Write the binary ``ids`` of ``sequences`` to shards in a new ``folder``; return their index.

    The index is also saved in the folder. It contains the remaining input columns plus ``slot``,
    ``shard``, ``byte_offset`` and ``record_crc32``, which overwrite columns of the same name. Null
    ``ids`` produce a padding-only record. ``sequence_id`` must be consecutive from 0, and no
    sequence may exceed the layout's length. Empty input produces a folder with no shards.

    Shards are written in ``n_passes`` passes over the input, each shuffling only the rows it
    writes. Files are renamed into place once complete and the manifest is written last, so task
    retries are idempotent and readers never see partial output.
    """
    spark = sequences.sparkSession
    target = Folder(spark, folder).qualified()
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    n_sequences = _validate_and_count(sequences)

    @F.arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), n_sequences, layout.key))

    records = nest_columns(
        sequences, ids=F.col("ids"), slot=assign_slots("sequence_id")
    )
    records = records.withColumn("row", F.col("row").dropFields("ids"))
    shard = floor_div(F.col("slot"), layout.sequences_per_shard).cast("int")
    records = records.withColumn("shard", shard)
    n_shards = max(math.ceil(n_sequences / layout.sequences_per_shard), 1)
    shards_per_pass = math.ceil(n_shards / n_passes)
    for start in range(0, n_shards, shards_per_pass):
        index_df = stored(
            _write_shards(
                records, range(start, start + shards_per_pass), target.path, layout
            )
        )
        index_df.write.mode("append").parquet((target / "index").path)
    manifest = json.dumps({"sequences": n_sequences, **asdict(layout)}, indent=2)
    file_system, path = _resolve_filesystem(target.path)
    with file_system.open_output_stream(f"{path}/{MANIFEST_FILE}") as stream:
        stream.write(manifest.encode())
    return spark.read.parquet((target / "index").path)


def read_training_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a completed folder in training order, starting at ``first_slot``."""
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_stream(f"{path}/{MANIFEST_FILE}") as stream:
        manifest = json.loads(stream.read())
    n_sequences = manifest.pop("sequences")
    layout = ShardLayout(**manifest)
    per_shard = layout.sequences_per_shard
    for shard, slots in groupby(
        range(first_slot, n_sequences), lambda slot: slot // per_shard
    ):
        with file_system.open_input_file(_shard_path(path, shard)) as file:
            file.seek(max(first_slot - shard * per_shard, 0) * layout.stride)
            for _ in slots:
                yield np.frombuffer(file.read(layout.stride), layout.id_type)


class _LaneChunker:
    """Chunks one lane's token stream into sequences, buffering the remainder between batches."""

    def __init__(self, lane: int, layout: ShardLayout) -> None:
        self.lane = lane
        self.layout = layout
        self.finished = 0
        self.ids = np.empty(0, layout.id_type)
        self.doc_ids = pa.array([], pa.int64())
        self.doc_ends = np.empty(0, np.int64)

    def sequences(
        self, batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            self.doc_ids = pa.concat_arrays([self.doc_ids, batch["doc_id"]])
            self.doc_ends = np.append(self.doc_ends, len(self.ids) + offsets[1:])
            self.ids = np.append(self.ids, ids.astype(self.layout.id_type))
            if (
                aligned_length := len(self.ids)
                - len(self.ids) % self.layout.sequence_length
            ):
                yield self._take(aligned_length)
        if len(self.ids):
            yield self._take(len(self.ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        length = self.layout.sequence_length
        starts = np.arange(0, n_tokens, length)
        stops = np.minimum(starts + length, n_tokens)
        first_docs, last_docs = np.searchsorted(
            self.doc_ends, [starts, stops - 1], side="right"
        )
        doc_counts = last_docs - first_docs + 1
        doc_ids = self.doc_ids.take(concat_ranges(first_docs, doc_counts))
        pad_length = -n_tokens % length
        padded = np.pad(
            self.ids[:n_tokens], (0, pad_length), constant_values=self.layout.pad_id
        )
        batch = pa.record_batch(
            {
                "lane": np.full(len(starts), self.lane, np.int32),
                "number": self.finished + np.arange(len(starts)),
                "n_tokens": (stops - starts).astype(np.int32),
                "doc_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(doc_counts), doc_ids
                ),
                "ids": matrix_to_binary(padded.reshape(-1, length)),
            }
        )
        next_doc = np.searchsorted(self.doc_ends, n_tokens, side="right")
        self.doc_ids, self.doc_ends = (
            self.doc_ids[next_doc:],
            self.doc_ends[next_doc:] - n_tokens,
        )
        self.ids, self.finished = self.ids[n_tokens:], self.finished + len(starts)
        return batch


def _validate_and_count(sequences: DataFrame) -> int:
    ids = F.col("sequence_id")
    aggregates = F.count("*"), F.count_distinct(ids), F.min(ids), F.max(ids)
    n_sequences, *id_stats = sequences.agg(*aggregates).first()
    if n_sequences and id_stats != [n_sequences, 0, n_sequences - 1]:
        raise ValueError(
            "sequence_id must number the sequences from 0, without gaps or repeats"
        )
    return n_sequences


def _write_shards(
    records: DataFrame, shards: range, folder: str, layout: ShardLayout
) -> DataFrame:
    """Repartition to one task per shard; each streams its shard to a file and emits index rows."""
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        for shard, shard_batches in _group_sorted_batches(batches, "shard"):
            temp_path = f"{path}/_unfinished-{uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                for batch in shard_batches:
                    checksums = [
                        _write_record(stream, ids.as_py(), padding)
                        for ids in batch["ids"]
                    ]
                    yield batch.drop_columns("ids").append_column(
                        "crc32", pa.array(checksums)
                    )
            file_system.move(temp_path, _shard_path(path, shard))

    shard = F.col("shard")
    partitioned = records.filter(shard.between(shards[0], shards[-1])).repartitionById(
        len(shards), shard
    )
    schema = records.drop("ids").withColumn("crc32", F.lit(None).cast("long")).schema
    return unnest_columns(
        partitioned.sortWithinPartitions("slot").mapInArrow(write_partition, schema),
        slot=F.col("slot"),
        shard=shard,
        byte_offset=F.col("slot") % layout.sequences_per_shard * layout.stride,
        record_crc32=F.col("crc32"),
    )


def _write_record(stream: pa.NativeFile, ids: bytes | None, padding: bytes) -> int:
    record = ids + padding[len(ids) :] if ids else padding
    if len(record) > len(padding):
        raise ValueError(
            f"A sequence of {len(record)} bytes exceeds the stride of {len(padding)}"
        )
    stream.write(record)
    return zlib.crc32(record)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system, mapping the s3a and s3n schemes to s3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by a non-negative ``column`` into one stream per value."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch[column].to_numpy(), prepend=-1))
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    return groupby(split_by_key(), lambda batch: batch[column][0].as_py())
