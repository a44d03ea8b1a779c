"""Simulate enforcing the bot threshold as a sliding-window rate limit.

Rejected clicks do not count towards the limit, so each second depends on the previous one and no window frame can
express the result. However, the recurrence is linear in the (min, +) algebra. With ``A(t)`` the clicks admitted up to
second ``t`` and ``n(t)`` the clicks sent in that second,

    A(t) = min(A(t - 1) + n(t), A(t - window) + limit).

A block of seconds therefore acts on the last ``window`` values of ``A`` as a small transition matrix that can be
computed independently of them. The matrices for a high-volume IP are computed in parallel. A sequential scan over each
run of consecutive blocks then finds every block's initial state, and the blocks are replayed in parallel.

The ``mapInPandas`` functions are closures, so executors need NumPy and pandas but not this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, shiftright, struct

from botsieve.operators.rules import WindowRule, label_seconds
from botsieve.operators.running import with_merged_span_start
from botsieve.session import truncate_lineage

_MIN_BLOCK_BITS = 7


def count_rejections_by_block(bot_seconds: DataFrame, rule: WindowRule) -> DataFrame:
    """Return ``ip, refused, first_refused_time, last_refused_time`` for each time block with rejected clicks."""
    window, limit = rule.window_s, rule.threshold - 1
    block_bits = max(_MIN_BLOCK_BITS, window.bit_length())
    block_size = 1 << block_bits

    def to_dense_counts(pdf: pd.DataFrame) -> np.ndarray:
        counts = np.zeros((len(pdf), block_size), dtype=np.int64)
        row_indices = np.repeat(np.arange(len(pdf)), pdf["offsets"].map(len))
        counts[row_indices, np.concatenate(pdf["offsets"].to_numpy())] = np.concatenate(
            pdf["counts"].to_numpy()
        )
        return counts

    def iter_admitted_totals(
        totals: list[np.ndarray], counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        for second in range(block_size):
            totals = [
                *totals[1:],
                np.minimum(totals[-1] + counts[:, [second]], totals[0] + limit),
            ]
            yield totals[-1]

    def compute_transition_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        identity = np.where(np.eye(window, dtype=bool), 0, 2**61)
        for pdf in batches:
            initial_totals = [np.tile(row, (len(pdf), 1)) for row in identity]
            final_totals = list(
                islice(
                    iter_admitted_totals(initial_totals, to_dense_counts(pdf)),
                    block_size - window,
                    None,
                )
            )
            yield pdf[["ip", "chain_start", "block"]].assign(
                matrix=list(np.hstack(final_totals))
            )

    def compute_initial_states(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        expected_key, state = None, None
        for pdf in batches:
            states = []
            for ip, _, block, matrix in pdf.itertuples(index=False):
                if (ip, block) != expected_key:
                    state = np.zeros(window, dtype=np.int64)
                states.append(state)
                expected_key = (ip, block + 1)
                state = (matrix.reshape(window, window) + state).min(axis=1)
            yield pdf[["ip", "block"]].assign(entry=states)

    def replay_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts = to_dense_counts(pdf)
            states = np.stack(pdf["entry"].to_numpy())
            totals = np.hstack(
                [
                    states[:, -1:],
                    *iter_admitted_totals(np.hsplit(states, window), counts),
                ]
            )
            rejected = counts - np.diff(totals, axis=1)
            block_start = pdf["block"].to_numpy() * block_size
            yield pdf[["ip"]].assign(
                refused=rejected.sum(axis=1),
                first_refused_time=block_start + (rejected > 0).argmax(axis=1),
                last_refused_time=block_start
                + (block_size - 1 - (rejected[:, ::-1] > 0).argmax(axis=1)),
            )

    sparse_counts = collect_list(
        struct(col("event_time").bitwiseAND(block_size - 1).alias("offset"), "clicks")
    )
    blocks = truncate_lineage(
        bot_seconds.groupBy("ip", shiftright("event_time", block_bits).alias("block"))
        .agg(sparse_counts.alias("cells"))
        .select(
            "ip",
            "block",
            col("cells.offset").alias("offsets"),
            col("cells.clicks").alias("counts"),
        )
    )
    initial_states = (
        with_merged_span_start(
            blocks.withColumn("next_block", col("block") + 1),
            ["ip"],
            "block",
            "next_block",
        )
        .mapInPandas(
            compute_transition_matrices,
            "ip STRING, chain_start BIGINT, block BIGINT, matrix ARRAY<BIGINT>",
        )
        .repartition("ip", "chain_start")
        .sortWithinPartitions("ip", "block")
        .mapInPandas(
            compute_initial_states, "ip STRING, block BIGINT, entry ARRAY<BIGINT>"
        )
    )
    return (
        blocks.join(initial_states, ["ip", "block"])
        .mapInPandas(
            replay_blocks,
            "ip STRING, refused BIGINT, first_refused_time BIGINT, last_refused_time BIGINT",
        )
        .where(col("refused") > 0)
    )


def simulate_rate_limit(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return admitted and rejected click counts, and the first and last rejection times, for each throttled IP.

    A click is admitted if fewer than ``threshold - 1`` were admitted in the window that ends at its second.
    Only seconds in a window that reaches the threshold can cause or contain a rejection, so only those go to Python.
    """
    if rule.slide_s != 1:
        raise ValueError(f"A rate limit slides by one second: {rule}")
    rejections = count_rejections_by_block(
        label_seconds(clicks, rule).where("is_bot"), rule
    )
    return (
        rejections.unionByName(
            clicks.groupBy("ip").agg(count("*").alias("sent")), allowMissingColumns=True
        )
        .groupBy("ip")
        .agg(
            (F.sum("sent") - F.sum("refused")).alias("admitted"),
            F.sum("refused").alias("refused"),
            F.min("first_refused_time").alias("first_refused_time"),
            F.max("last_refused_time").alias("last_refused_time"),
        )
        .where(col("refused") > 0)
    )
