"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from botsieve.llm.frames import text_of
from botsieve.llm.words import (
    counts_to_offsets,
    concat_ranges,
    release_memory,
    iter_text_slices,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# The default pre-tokenizer regex ends a run of letters at each of these, so a word is cached once whichever one follows.
_PUNCTUATION_BYTES = b".,:;!?\n"
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 2_000
_DECAY_FACTOR = 0.95
_MAX_CACHED_WORDS = 200_000


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether a tokenizer is byte-level BPE with the default regex, which splits at each word's leading space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_match_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in definition["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or added_tokens_match_spaces
    )


class Encoder:
    """Tokenizer wrapper that produces identical ids, but runs byte-level tokenizers only on uncached words."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.by_words = _splits_at_spaces(config)
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)
        self.starts_word = np.arange(256) > 0x20
        self.starts_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        self.is_mark = np.isin(np.arange(256), list(_PUNCTUATION_BYTES))
        for token in config["added_tokens"]:
            self.is_mark[list(token["content"].encode())] = False
            self.starts_word[token["content"].encode()[0]] = False
            self.token_bytes[token["id"]] = len(token["content"].encode())
        self.words = pa.array([], pa.large_string())
        self.uses = np.empty(0)
        self.ids = np.empty(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words. Counts decay, so the cache adapts to a new language or source."""
        top_indices = np.argpartition(-self.uses, _MAX_CACHED_WORDS)[:_MAX_CACHED_WORDS]
        token_counts = np.diff(self.first)[top_indices]
        self.ids, self.first = self.ids[
            concat_ranges(self.first[top_indices], token_counts)
        ], counts_to_offsets(token_counts)
        self.words = pc.take(
            self.words, top_indices, memory_pool=pa.system_memory_pool()
        )
        self.uses = _DECAY_FACTOR * self.uses[top_indices]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts one at a time, without tracking character offsets.

        A larger batch would keep all of its encodings in memory and use multiple cores.
        """
        batches = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        encoded = [np.array(encoding.ids, np.uint32) for (encoding,) in batches]
        return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])

    def _learn(self, words: pa.Array) -> None:
        """Cache new words by encoding them as concatenated strings and mapping tokens back to words by byte length."""
        data = words.buffers()[2]
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][
            : len(words) + 1
        ]
        raw = np.frombuffer(data, np.uint8)
        can_concat = (raw[offsets[:-1]] == 0x20) & (np.diff(offsets) > 1)
        can_concat &= self.starts_word[raw[np.minimum(offsets[:-1] + 1, len(raw) - 1)]]
        can_concat[::_WORDS_PER_CALL] = False
        chunk_offsets = np.append(offsets[:-1][~can_concat], offsets[-1])
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        )
        ids, _ = self._encode_whole(chunks.to_pylist())
        ends = np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), offsets[1:] - offsets[0]
        )
        self.first, self.ids = np.concatenate(
            [self.first, len(self.ids) + ends]
        ), np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text's ids. Texts must be non-null."""
        if not self.by_words:
            return self._encode_whole(texts.to_pylist())
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget_rare_words()
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(text_bytes)
        raw = np.frombuffer(data, np.uint8)
        text_starts = counts_to_offsets(np.fromiter(map(len, text_bytes), np.int64))
        space_positions = np.flatnonzero(raw[:-1] == 0x20)
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[space_positions[self.starts_word[raw[space_positions + 1]]]] = True
        is_boundary[np.maximum(text_starts - 1, 0)] = False
        punct_positions = 1 + np.flatnonzero(self.is_mark[raw[1:]])
        prev_lower = raw[punct_positions - 1] | 0x20
        is_boundary[text_starts] = is_boundary[
            punct_positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )

        # Use the system allocator so NumPy can reuse freed memory; Arrow's default pool would retain it.
        n_cached = len(self.words)
        pool = pa.system_memory_pool()
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self.words, words], pool), memory_pool=pool
        )
        self.words = dict_array.dictionary
        if len(self.words) > n_cached:
            self._learn(self.words[n_cached:])
        word_indices = dict_array.indices.to_numpy()[n_cached:]
        self.uses = np.pad(self.uses, (0, len(self.words) - n_cached)) + np.bincount(
            word_indices, minlength=len(self.words)
        )
        token_counts = np.diff(self.first)[word_indices]
        return (
            self.ids[concat_ranges(self.first[word_indices], token_counts)],
            counts_to_offsets(token_counts)[np.searchsorted(word_offsets, text_starts)],
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    n_pieces = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    byte_offsets = (4 * np.append(offsets[doc_index] + start, offsets[-1])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.astype("<u4"))]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_index), buffers)
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.RecordBatch.from_arrays(
        columns, ["doc_id", "piece", "start", "length", "ids"]
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces only if they exceed ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids``. The first piece holds the remainder and all later pieces are full.
    ``ids`` is packed as little-endian 32-bit integers. The tokenizer's JSON file is read on the driver and broadcast to
    the executors.

    Null or empty text is encoded as just ``end_id``, and long texts are not truncated. Every row produces its own
    pieces, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("A piece needs room for a token")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(definition.value)
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    max_tokens,
                )
                row_offset += len(texts)
        del encoder
        release_memory()

    texts = docs.select(col("doc_id").cast("long"), text_of().alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    )
