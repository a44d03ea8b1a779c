"""Partition documents into blocks of a few megabytes, for operators that shuffle one value per word.

One Spark row per word would be many times larger than the corpus. Instead, each block pre-aggregates its values and
sends each bucket one row of packed integers. Even a hot key found in a third of all documents is sent once per block.

There are as many buckets as blocks. With more than ``FAN_OUT`` of them, each row would hold too few values, so
messages are routed through a multi-stage shuffle in which each stage resolves some digits of the bucket ID.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from botsieve.llm.frames import row_key, materialize, text_of
from botsieve.llm.words import run_starts
from botsieve.operators.joins import lookup_join

BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 20
FAN_OUT = 512
KEY_BITS = 48
MESSAGES = "receiver BIGINT, packed BINARY"

_ROW_OVERHEAD_BYTES = 64


def pack_columns(*columns: np.ndarray) -> bytes:
    """Delta-encode and compress equal-length integer columns. Sorted or slowly changing columns compress best."""
    deltas = np.diff(np.stack(columns).astype(np.int64, copy=False), prepend=0)
    zigzag = (deltas << 1) ^ (deltas >> 63)
    return zstandard.compress(
        zigzag.view(np.uint8).reshape(*deltas.shape, 8).transpose(0, 2, 1).tobytes(), 1
    )


def unpack_columns(packed: bytes, n_columns: int) -> np.ndarray:
    """Decode the output of ``pack_columns`` into a matrix with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        n_columns, 8, -1
    )
    zigzag = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.uint64)[
        :, :, 0
    ]
    return np.cumsum(
        (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1), axis=1
    )


def _decode_messages(messages: pa.Table, n_columns: int) -> np.ndarray:
    """Decode messages into a matrix whose rows are the final receiver, the sender and the payload columns."""
    chunks = [
        unpack_columns(packed, n_columns + 2)
        for packed in messages["packed"].to_pylist()
    ]
    return np.hstack([np.empty((n_columns + 2, 0), np.int64), *chunks])


def receive_messages(messages: pa.Table, n_columns: int) -> np.ndarray:
    """Return the sender and payload columns of all entries, sorted by sender and then by send order."""
    entries = _decode_messages(messages, n_columns)[1:]
    return entries.take(np.argsort(entries[0], kind="stable"), axis=1)


@dataclass(frozen=True)
class MessageRouter:
    """Routes integer columns between ``size`` blocks and ``size`` buckets, with at most ``fan_out`` targets per task."""

    size: int
    fan_out: int

    @property
    def n_hops(self) -> int:
        """The number of shuffles needed to deliver a message."""
        return next(hops for hops in range(1, 64) if self.fan_out**hops >= self.size)

    @property
    def radix(self) -> int:
        """The smallest base in which ``n_hops`` digits address all blocks. A larger one would leave too few relays."""
        return next(
            base
            for base in range(1, self.fan_out + 1)
            if base**self.n_hops >= self.size
        )

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Range-partition keys from ``truncate_hashes`` into buckets. Sorted keys give sorted bucket IDs."""
        return keys // ((1 << KEY_BITS) // self.size + 1)

    def send(
        self, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Encode the columns as ``MESSAGES`` rows that route each entry to its receiver. Receivers must be sorted."""
        return self._forward(
            1, np.stack([receivers, np.full(len(receivers), sender), *columns])
        )

    def deliver(self, messages: DataFrame, n_columns: int) -> DataFrame:
        """Forward messages through the remaining hops until every row's ``receiver`` is its final destination."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            def sort_and_forward(incoming: pa.Table) -> pa.Table:
                entries = _decode_messages(incoming, n_columns)
                return self._forward(
                    hop, entries.take(np.argsort(entries[0], kind="stable"), axis=1)
                )

            return sort_and_forward

        for hop in range(2, self.n_hops + 1):
            messages = messages.groupBy("receiver").applyInArrow(
                make_relay(hop), MESSAGES
            )
        return messages

    def _forward(self, hop: int, entries: np.ndarray) -> pa.Table:
        """Pack entries by next hop. Relay IDs use leading receiver and sender digits, so each gets one block's load."""
        stride = self.radix ** (self.n_hops - hop)
        next_hops = entries[0] // stride * stride + entries[1] // self.radix**hop
        starts = run_starts(next_hops)
        packed = [
            pack_columns(*entries[:, start:end])
            for start, end in zip(starts, [*starts[1:], len(next_hops)])
        ]
        return pa.table(
            {
                "receiver": pa.array(next_hops[starts], pa.int64()),
                "packed": pa.array(packed, pa.binary()),
            }
        )


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the top ``KEY_BITS`` bits of each hash."""
    return (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its row order is deterministic after a shuffle."""
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _sum_shared_key_counts(
    post: MessageRouter, bucket: int, messages: pa.Table
) -> pa.Table:
    senders, keys, counts = receive_messages(messages, 2)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
    is_shared = totals > 1
    return post.send(bucket, senders[is_shared], keys[is_shared], totals[is_shared])


def _salt_skewed_rows(
    texts_df: DataFrame, skewed_keys_df: DataFrame, n_partitions: int
) -> DataFrame:
    """Add a salt column ``part`` that splits each skewed key's rows into chunks of ``PART_BYTES``; other rows get 0.

    Duplicate rows are indistinguishable, so they are regenerated from a single copy to keep the salt deterministic.
    """
    n_parts_expr = f"least(n_rows, ceil(n_bytes / {PART_BYTES})) AS n_parts"
    joined_df = lookup_join(
        texts_df,
        skewed_keys_df.selectExpr("key", "n_rows", "n_rows AS weight", n_parts_expr),
        ["key"],
        "left",
    )
    deduplicated_df = materialize(joined_df.filter("n_parts IS NOT NULL").distinct())
    salted_df = deduplicated_df.selectExpr(
        "*", "explode(sequence(0L, n_parts - 1)) AS part"
    ).repartition(n_partitions, "key", "part")
    replicated_df = salted_df.selectExpr(
        *texts_df.columns,
        "part",
        "explode(sequence(part, n_rows - 1, n_parts)) AS copy",
    )
    return (
        joined_df.filter("n_parts IS NULL")
        .selectExpr(*texts_df.columns, "0L AS part")
        .unionByName(replicated_df.drop("copy"))
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents as ``block, key, doc_id, text`` rows. All steps of a query plan reuse the same shuffle of the texts."""

    texts: DataFrame
    post: MessageRouter
    n_documents: int

    @classmethod
    def deal(cls, docs_df: DataFrame) -> DocumentBlocks:
        """Measure the corpus and hash-partition it by ID and text, to avoid skew from duplicates and hot sources.

        Rows with the same ID and text that total more than ``PART_BYTES`` are salted across consecutive blocks.
        """
        texts_df = docs_df.select(
            row_key().alias("key"), col("doc_id").cast("long"), text_of().alias("text")
        )
        total_bytes = F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES).alias("n_bytes")
        key_stats_df = texts_df.groupBy("key").agg(
            count("*").alias("n_rows"), total_bytes
        )
        is_skewed = (col("n_rows") > 1) & (col("n_bytes") > PART_BYTES)
        n_documents, n_bytes, n_skewed_keys = key_stats_df.agg(
            F.sum("n_rows"), F.sum("n_bytes"), count_if(is_skewed)
        ).first()
        shuffle_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_blocks = max(shuffle_partitions, (n_bytes or 0) // BLOCK_BYTES + 1)
        salted_df = (
            _salt_skewed_rows(
                texts_df, key_stats_df.filter(is_skewed), shuffle_partitions
            )
            if n_skewed_keys
            else texts_df.withColumn("part", lit(0))
        )
        block_id = (pmod(xxhash64("key"), lit(n_blocks)) + col("part")) % n_blocks
        return cls(
            salted_df.withColumn("block", block_id).drop("part"),
            MessageRouter(n_blocks, FAN_OUT),
            n_documents or 0,
        )

    def visit(
        self,
        messages_df: DataFrame,
        block_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its messages by ``receiver`` and call ``block_fn(block_id, documents, messages)``."""

        def process_block(
            group_key: tuple[pa.Scalar], documents: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return block_fn(group_key[0].as_py(), _sort_block(documents), messages)

        return (
            self.texts.groupBy("block")
            .cogroup(messages_df.groupBy("receiver"))
            .applyInArrow(process_block, schema)
        )

    def answer(
        self,
        requests_df: DataFrame,
        n_columns: int,
        reply_fn: Callable[[int, pa.Table], pa.Table],
    ) -> DataFrame:
        """Call ``reply_fn(bucket_id, messages)`` for every bucket and route the replies back to the blocks.

        Requests and replies both have ``n_columns`` columns. Every hop leaves shuffle files on disk, so multi-hop
        replies are materialized to free the requests' files before the replies are routed.
        """

        def process_bucket(bucket: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
            return reply_fn(bucket[0].as_py(), messages)

        replies_df = (
            self.post.deliver(requests_df, n_columns)
            .groupBy("receiver")
            .applyInArrow(process_bucket, MESSAGES)
        )
        return self.post.deliver(
            materialize(replies_df) if self.post.n_hops > 1 else replies_df, n_columns
        )

    def shared_keys(self, key_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count corpus-wide occurrences of the ``truncate_hashes`` keys that ``key_fn`` extracts from each block.

        Returns messages that give each block its keys that occur more than once, in order, with their total counts.
        """
        router = self.post

        def count_block_keys(
            group_key: tuple[pa.Scalar], documents: pa.Table
        ) -> pa.Table:
            keys, counts = np.unique(
                key_fn(documents.combine_chunks()), return_counts=True
            )
            return router.send(group_key[0].as_py(), router.buckets(keys), keys, counts)

        partial_counts_df = self.texts.groupBy("block").applyInArrow(
            count_block_keys, MESSAGES
        )
        return self.answer(
            partial_counts_df, 2, partial(_sum_shared_key_counts, router)
        )
