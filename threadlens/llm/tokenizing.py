"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from threadlens.llm.batches import EncodedWords, lengths_to_offsets, concat_ranges

MAX_REMEMBERED_IDS = 12_000_000
TEXTS_PER_CALL = 400
# Delimits words encoded in a single call; its token id is removed from the output.
_WORD_SEPARATOR = "^"

# Normalizers that never cross whitespace, and pre-tokenizers that also discard it.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each document as token ids, without special tokens, followed by ``end_id``.

    Broadcast the encoder so that each worker process builds the tokenizer only once. If the
    tokenizer encodes words independently, the worker also caches token ids per word, which is
    several times faster and produces the same ids.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        """Load the tokenizer file on the driver; executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_type(self) -> str:
        """Return the smallest little-endian unsigned dtype (16 or 32 bits) that fits every id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated 32-bit token ids and per-text offsets. Null is treated as empty."""
        if self._memory is None:
            ids, lengths = _encode_texts(
                self._tokenizer, texts.fill_null("").to_pylist()
            )
            offsets = lengths_to_offsets(lengths)
        else:
            ids, offsets = self._memory.encode(EncodedWords.split(texts))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so extra threads would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> _WordTokenCache | None:
        is_cacheable = _treats_words_independently(json.loads(self.definition))
        return _WordTokenCache(self._tokenizer) if is_cacheable else None


class _WordTokenCache:
    """Cache of token ids per word, indexed by sorted 64-bit word hashes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def encode(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        if len(self.ids) > MAX_REMEMBERED_IDS:
            self._forget()
        hashes = words.vocabulary_hashes()
        order = np.argsort(hashes)
        self._learn(hashes[order], words.vocabulary.take(order))
        indexes = np.empty(len(order), np.int64)
        indexes[order] = np.searchsorted(self.hashes, hashes[order])
        starts = self.starts[indexes][words.codes]
        lengths = self.lengths[indexes][words.codes]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _learn(self, hashes: np.ndarray, vocabulary: pa.Array) -> None:
        indexes = np.searchsorted(self.hashes, hashes)
        is_miss = indexes == len(self.hashes)
        is_miss[~is_miss] = self.hashes[indexes[~is_miss]] != hashes[~is_miss]
        words = vocabulary.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        ids, lengths = _encode_words(self.tokenizer, words)
        self.hashes = np.insert(self.hashes, indexes[is_miss], hashes[is_miss])
        self.starts = np.insert(
            self.starts,
            indexes[is_miss],
            len(self.ids) + lengths_to_offsets(lengths)[:-1],
        )
        self.lengths = np.insert(self.lengths, indexes[is_miss], lengths)
        self.ids = np.append(self.ids, ids)

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int32)


def _encode_words(
    tokenizer: Tokenizer, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_encode_texts``, but joins independent words into one text to halve the cost."""
    separator_ids, _ = _encode_texts(tokenizer, [_WORD_SEPARATOR])
    results = [_encode_texts(tokenizer, [])]
    for start in range(0, len(words), TEXTS_PER_CALL):
        batch = words[start : start + TEXTS_PER_CALL]
        ids, _ = _encode_texts(tokenizer, [f" {_WORD_SEPARATOR} ".join([*batch, ""])])
        ends = np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        if len(ends) == len(batch):
            results.append((np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
        else:
            results.append(_encode_texts(tokenizer, batch))
    ids, lengths = map(np.concatenate, zip(*results))
    return ids, lengths


def _encode_texts(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the token count of each text."""
    ids_per_text = [
        encoding.ids
        for start in range(0, len(texts), TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + TEXTS_PER_CALL], add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), np.fromiter(
        map(len, ids_per_text), np.int32
    )


def _treats_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return (
        all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        in _WHITESPACE_PRE_TOKENIZERS
        and all(content.split() == [content] for content in added_tokens)
        and not definition["model"].get("dropout")
    )
