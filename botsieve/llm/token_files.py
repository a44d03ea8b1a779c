"""Read and write a tokenized corpus as ORC files sorted by document id.

``tokens/`` has one row per document, with its token ids as an integer array, which ORC stores with run-length encoding
and bit packing. Files cover consecutive document id ranges and are split into stripes that tasks can read in parallel.
Each row group has min/max statistics and a Bloom filter on ``doc_id``, so a lookup decodes only the row groups that
contain the requested documents.

Each row stores its token offset within its file, and ``index/`` stores the global offset of each file. Texts are
therefore sorted and encoded once, and token ids are never shuffled. The index is written last, so a directory without
one is incomplete.
"""

from __future__ import annotations

import json
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from botsieve.llm.frames import text_of
from botsieve.llm.tokens import Encoder
from botsieve.llm.words import (
    counts_to_offsets,
    concat_ranges,
    release_memory,
    iter_text_slices,
)
from botsieve.operators.joins import lookup_join
from botsieve.operators.running import with_running_aggregates, total

_TOKENS_SCHEMA = (
    "doc_id BIGINT, file INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_INDEX_SCHEMA = "file INT, first_doc_id BIGINT, last_doc_id BIGINT, n_documents BIGINT, n_tokens BIGINT, start BIGINT"

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 250
_MAX_CACHED_WORDS = 600_000

# Normalizers that treat each word independently of its context, and pre-tokenizers that split into words and punctuation.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_DROPPING_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC file, stripe and row group sizing. Each file holds the token ids for about ``text_bytes_per_file`` of text."""

    text_bytes_per_file: int = 64 << 20
    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1000
    false_positive_rate: float = 0.01

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.rows_per_group, 10_000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positive_rate),
        }


def _drops_whitespace(definition: dict) -> bool:
    """Return whether encoding a text is equivalent to encoding its words separately and concatenating the ids."""
    normalizer, pre_tokenizer = (
        definition.get(name) or {} for name in ("normalizer", "pre_tokenizer")
    )
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
            if step
        )
        and first_step in _WHITESPACE_DROPPING_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            set(token["content"]).isdisjoint(f".,{string.whitespace}")
            for token in definition["added_tokens"]
        )
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and a period or comma, where the tokenizer splits anyway."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    punct_positions = 1 + np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    punct_positions = punct_positions[
        (data[punct_positions - 1] >= ord("a"))
        & (data[punct_positions - 1] <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(punct_positions, offsets), np.insert(
        data, punct_positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class WordEncoder:
    """Encoder for tokenizers that drop whitespace. Caches token ids per distinct word, which is several times faster."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[
                [
                    token_id
                    for token, token_id in self.tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True

    def _encode_words(
        self, words: list[str], is_alphabetic: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the end offset of each word's ids.

        An alphabetic word has at least one end-of-word token. If every word has exactly one, the expensive character
        offset computation can be skipped.
        """
        if is_alphabetic:
            ids = np.array(
                self.tokenizer.encode_batch_fast(
                    [" ".join(words)], add_special_tokens=False
                )[0].ids,
                "u4",
            )
            if len(ends := np.flatnonzero(self.ends_word[ids]) + 1) == len(words):
                return ids, ends
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = [start for start, _ in encoded.offsets]
        return np.array(encoded.ids, "u4"), np.searchsorted(
            starts, np.cumsum([len(word) + 1 for word in words])
        )

    def _learn(self, words: list[str]) -> None:
        for is_alphabetic in (True, False):
            group = [word for word in words if word.isalpha() == is_alphabetic]
            for batch_start in range(0, len(group), _WORDS_PER_CALL):
                batch = group[batch_start : batch_start + _WORDS_PER_CALL]
                ids, ends = self._encode_words(batch, is_alphabetic)
                data, byte_offsets = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.known.update(
                    zip(
                        batch,
                        [data[start:end] for start, end in pairwise(byte_offsets)],
                    )
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text's ids. Texts must be non-null."""
        if len(self.known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self.known = dict(islice(self.known.items(), _MAX_CACHED_WORDS * 3 // 4))
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        dict_array = word_lists.flatten().dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        word_indices = dict_array.indices.to_numpy()
        self._learn([word for word in words if word not in self.known])
        packed_ids = [self.known[word] for word in words]
        token_counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids = np.frombuffer(b"".join(packed_ids), np.uint32)[
            concat_ranges(
                counts_to_offsets(token_counts)[word_indices],
                token_counts[word_indices],
            )
        ]
        return (
            ids,
            counts_to_offsets(token_counts[word_indices])[
                word_lists.offsets.to_numpy()
            ],
        )


def create_encoder(definition: str) -> Encoder | WordEncoder:
    """Return the fastest encoder whose output exactly matches the tokenizer with this JSON definition."""
    return (
        WordEncoder(definition)
        if _drops_whitespace(json.loads(definition))
        else Encoder(definition)
    )


def _partition_texts_by_file(docs: DataFrame, layout: OrcLayout) -> DataFrame:
    """Return ``doc_id, text, file`` with one range partition per file. Even duplicate rows may span several files."""
    texts = docs.select(col("doc_id").cast("long"), text_of().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    min_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, n_bytes // _SLICE_BYTES
    )
    sort_keys = [asc_nulls_last("doc_id"), "variant"]
    return (
        texts.withColumns({"variant": xxhash64("text"), "source": spark_partition_id()})
        .repartitionByRange(
            max(min_partitions, n_bytes // layout.text_bytes_per_file + 1),
            *sort_keys,
            "source",
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("file"))
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 2,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``doc_id, text`` row, append ``end_id``, and write the ids under ``path``, which must be new.

    The tokenizer's JSON file is read on the driver and broadcast to the executors.

    Null or empty text is encoded as just ``end_id``, and long texts are not truncated. Every row is written, including
    duplicates; null document ids sort last, and ties are broken by a hash of the text. Other columns are ignored, and
    empty input produces a directory that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = None, 0
        for batch in batches:
            encoder = encoder or create_encoder(definition.value)
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).view(np.int32)
                offsets = offsets + np.arange(len(offsets))
                rows = batch.slice(row_offset, len(texts))
                columns = {
                    "offset": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                id_lists = pa.ListArray.from_arrays(offsets, ids)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "file": rows["file"],
                        **columns,
                        "ids": id_lists,
                    }
                )
                row_offset = row_offset + len(texts)
                token_offset = token_offset + len(ids)
        del encoder
        release_memory()

    _partition_texts_by_file(docs, layout).mapInArrow(
        tokenize, _TOKENS_SCHEMA
    ).write.options(**layout.options).orc(f"{path}/tokens")
    grouped_by_file = (
        spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens").groupBy("file")
    )
    file_stats = grouped_by_file.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    with_running_aggregates(file_stats, [], "file", start=total("n_tokens")).write.orc(
        f"{path}/index"
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, first_doc_id, last_doc_id, n_documents, n_tokens, start`` for each file under ``path``."""
    return spark.read.schema(_INDEX_SCHEMA).orc(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for the documents under ``path``, optionally filtered to ``doc_ids``.

    ``start`` is the total token count of all preceding documents. Filters on ``doc_id`` are pushed down to the ORC
    indexes.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    filtered = (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )
    file_offsets = read_token_index(spark, path).selectExpr(
        "file", "start", "n_documents AS weight"
    )
    return lookup_join(filtered, file_offsets, ["file"]).selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of token ids, serialized as little-endian 32-bit integers."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return checksum(ids)
