"""Site style tree (Yi, Liu and Li, 2003), stored as a table so that no host has to fit in a single task.

The layout trees of a host's pages are merged by node path. For the ``m`` pages that contain a node, using base-``m``
logarithms:

- ``presentation`` is the entropy of the layout styles of the node's children.
- ``content`` is one minus the mean entropy of the node's words across pages. It is 1 if every word appears on only one
  page, and 0 if every word is equally frequent on all pages. The mean is weighted by word occurrences, so a template
  with an incrementing number does not gain importance as the host grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from botsieve.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    MESSAGES,
    MessageRouter,
    receive_messages,
)
from botsieve.llm.frames import materialize
from botsieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    mix64,
    run_starts,
    iter_text_slices,
)
from botsieve.operators.joins import lookup_join

# To limit skew, a node's words are spread over one bucket per this many characters of its text across all pages.
CHARS_PER_SLOT = 1 << 17

_LOG_UNIT = 1 << 16


def _sum_by_node_and_word(
    nodes: np.ndarray, words: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Group by node and 32-bit word hash, and return the sorted keys followed by the sum of each value column."""
    unique_nodes, node_indices = np.unique(
        nodes[starts := run_starts(nodes)], return_inverse=True
    )
    keys = np.repeat(node_indices, np.diff([*starts, len(nodes)])) << 32 | words
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    unique_keys = keys[order[group_starts]]
    return [
        unique_nodes[unique_keys >> 32],
        unique_keys & 0xFFFFFFFF,
        *(np.add.reduceat(column[order], group_starts) for column in values),
    ]


def _emit_word_counts(
    post: MessageRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the sums of ``c`` and ``c ln c`` across pages, where ``c`` is a word's count in one node of one page.

    A task processes many blocks' worth of text, so each slice gets its own sender id to spread the load over all relays.
    """
    slice_ids = count()
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], BLOCK_BYTES):
            rows = batch.slice(row_offset, len(texts))
            tokenized = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
            row_offset += len(texts)
            row_word_keys = np.repeat(np.arange(len(texts)) << 32, tokenized.counts) | (
                tokenized.hashes() >> 32
            ).view(np.int64)
            row_word_keys, counts = np.unique(row_word_keys, return_counts=True)
            log_terms = np.rint(counts * np.log(counts) * _LOG_UNIT).astype(np.int64)
            row_nodes = rows["node"].to_numpy()
            nodes, words, *sums = _sum_by_node_and_word(
                row_nodes[row_word_keys >> 32],
                row_word_keys & 0xFFFFFFFF,
                counts,
                log_terms,
            )
            unique_nodes, first_rows = np.unique(row_nodes, return_index=True)
            slots = (
                words
                * rows["n_slots"].to_numpy()[first_rows][
                    np.searchsorted(unique_nodes, nodes)
                ]
                >> 32
            )
            buckets = (nodes % post.size + slots) % post.size
            order = np.argsort(buckets, kind="stable")
            sender_key = np.array(
                [rows["task"][0].as_py() << 32 | next(slice_ids)], np.uint64
            )
            sender = mix64(sender_key).item() % post.size
            yield from post.send(
                sender, *(column[order] for column in (buckets, nodes, words, *sums))
            ).to_batches()


def _sum_entropies(messages: pa.Table) -> pa.Table:
    """Compute one bucket's partial aggregates per node: ``n_words`` and the sum of the words' entropies in nats."""
    nodes, _, counts, log_terms = _sum_by_node_and_word(
        *receive_messages(messages, 4)[1:]
    )
    node_starts = run_starts(nodes)
    entropies = counts * np.log(counts) - log_terms / _LOG_UNIT
    n_words, entropy = (
        np.add.reduceat(column, node_starts) for column in (counts, entropies)
    )
    return pa.table(
        {"node": nodes[node_starts], "n_words": n_words, "entropy": entropy}
    )


def build_style_tree(page_nodes: DataFrame) -> DataFrame:
    """Return ``node, n_styles, mean_chars, presentation, content`` for every node found on at least two pages.

    ``page_nodes`` has one ``node, style, n_chars, text`` row per node per page, and is scanned several times.
    """
    style_counts = page_nodes.groupBy("node", "style").agg(
        F.count("*").alias("n"), F.sum("n_chars").alias("n_chars")
    )
    agg_exprs = [
        "sum(n) AS m",
        "count(*) AS n_styles",
        "sum(n_chars) AS n_chars",
        "sum(n * ln(n)) / sum(n) AS sameness",
    ]
    node_stats = materialize(style_counts.groupBy("node").agg(*map(expr, agg_exprs)))

    min_buckets = int(page_nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    router = MessageRouter(
        max(
            min_buckets,
            2 * (node_stats.agg(F.sum("n_chars")).first()[0] or 0) // BLOCK_BYTES,
        ),
        FAN_OUT,
    )
    slots = node_stats.selectExpr(
        "node",
        "m AS weight",
        f"least(n_chars div {CHARS_PER_SLOT}, {router.size}) AS n_slots",
    )
    texts = lookup_join(
        page_nodes.filter("n_chars > 0"), slots.filter("n_slots > 1"), ["node"], "left"
    )
    map_input = texts.selectExpr(
        "node",
        "text",
        "coalesce(n_slots, 1) AS n_slots",
        "spark_partition_id() AS task",
    )
    mean_entropies = (
        router.deliver(
            map_input.mapInArrow(partial(_emit_word_counts, router), MESSAGES), 4
        )
        .groupBy("receiver")
        .applyInArrow(_sum_entropies, "node BIGINT, n_words BIGINT, entropy DOUBLE")
        .groupBy("node")
        .agg(expr("sum(entropy) / sum(n_words) AS spread"))
    )
    return (
        node_stats.filter("m > 1")
        .join(mean_entropies, "node", "left")
        .selectExpr(
            "node",
            "n_styles",
            "n_chars / m AS mean_chars",
            "round(1 - sameness / ln(m), 4) AS presentation",
            "round(1 - coalesce(spread, 0) / ln(m), 4) AS content",
        )
    )
