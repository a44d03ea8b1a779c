"""Exact substring deduplication using a compacted De Bruijn graph.

Each window of words is an edge from its first ``window - 1`` words to its last ``window - 1``. An edge that also occurs
in an earlier document is identified by its source coordinate, the position of its first occurrence. A duplicated
passage is a walk along such edges. Each block emits its repeated edges, several per row, and joins on their shared
nodes build the walks and split them where the graph branches. The text of each resulting path is digested once at its
source, and an occurrence is removed only if its words have the same SHA-256 digest.

Most windows are unique, so they are prefiltered by minimiser, the smallest hash among a window's half-length n-grams.
Equal windows have equal minimisers, so the prefilter has no false negatives.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lead,
    lit,
    sort_array,
    struct,
)

from botsieve.llm.blocks import (
    KEY_BITS,
    MESSAGES,
    DocumentBlocks,
    MessageRouter,
    receive_messages,
    truncate_hashes,
)
from botsieve.llm.frames import materialize
from botsieve.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    ngram_hashes,
    lookup_hashes,
    mix64,
    run_starts,
    sliding_minimum,
)
from botsieve.operators.joins import skew_join

EDGES_PER_ROW = 16

_EDGE_COLUMNS = [
    "block",
    "document",
    "start",
    "n_edges",
    "source_id",
    "source_block",
    "source_start",
]
_PATH_KEY = ["source_block", "source_start", "n_edges"]
_SPAN = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("source_id", pa.int64())]
)
_RESULT = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,"
    " spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, source_id: BIGINT>>"
)


def _tokenize_into_windows(
    documents: pa.Table, window: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return a block's words and the window start positions in documents with a non-null id."""
    words = TokenizedTexts(documents["text"], WHITESPACE_TRANSLATION)
    starts = words.windows(window)
    has_id = np.repeat(pc.is_valid(documents["doc_id"]).to_numpy(), words.counts)
    return words, starts[has_id[starts]]


def _compute_minimisers(
    hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    ngram_size = (window + 1) // 2
    return truncate_hashes(
        mix64(
            sliding_minimum(ngram_hashes(hashes, ngram_size), window - ngram_size + 1)[
                starts
            ]
        )
    )


def _prefilter_keys(window: int, documents: pa.Table) -> np.ndarray:
    """Return the minimiser of each window, collapsing consecutive duplicates within a document."""
    words, starts = _tokenize_into_windows(documents, window)
    keys = _compute_minimisers(words.hashes(), starts, window)
    return keys[np.union1d(run_starts(keys), run_starts(words.owners(starts)))]


def _edge_hashes(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    return (ngram_hashes(hashes, window)[starts] >> np.uint64(1)).view(np.int64)


def _window_doc_ids(
    documents: pa.Table, words: TokenizedTexts, starts: np.ndarray
) -> np.ndarray:
    return documents["doc_id"].fill_null(0).to_numpy()[words.owners(starts)]


def _emit_candidate_edges(
    window: int, post: MessageRouter, block: int, documents: pa.Table, sieve: pa.Table
) -> pa.Table:
    """Emit each distinct edge that passes the prefilter, with its first position and doc id range in this block."""
    words, starts = _tokenize_into_windows(documents, window)
    hashes = words.hashes()
    starts = starts[
        lookup_hashes(
            receive_messages(sieve, 2)[1], _compute_minimisers(hashes, starts, window)
        )[0]
    ]
    edges = _edge_hashes(hashes, starts, window)
    order = np.argsort(edges, kind="stable")
    edges, starts = edges[order], starts[order]
    doc_ids = _window_doc_ids(documents, words, starts)
    group_starts = run_starts(edges)
    max_id_deltas = np.maximum.reduceat(doc_ids, group_starts) - doc_ids[group_starts]
    buckets = post.buckets(edges[group_starts] >> (63 - KEY_BITS))
    return post.send(
        block,
        buckets,
        edges[group_starts],
        doc_ids[group_starts],
        starts[group_starts],
        max_id_deltas,
    )


def _resolve_edge_sources(
    post: MessageRouter, bucket: int, announced: pa.Table
) -> pa.Table:
    """Send each edge's source coordinate to the blocks that repeat the edge."""
    blocks, edges, doc_ids, starts, max_id_deltas = receive_messages(announced, 4)
    order = np.lexsort((doc_ids, edges))
    group_starts = run_starts(edges[order])
    source_rows = np.empty_like(order)
    source_rows[order] = np.repeat(
        order[group_starts], np.diff([*group_starts, len(order)])
    )
    repeat_rows = np.flatnonzero(doc_ids + max_id_deltas > doc_ids[source_rows])
    source_rows = source_rows[repeat_rows]
    return post.send(
        bucket,
        blocks[repeat_rows],
        edges[repeat_rows],
        doc_ids[source_rows],
        blocks[source_rows],
        starts[source_rows],
    )


def _find_repeated_edges(
    window: int, per_row: int, block: int, documents: pa.Table, named: pa.Table
) -> pa.Table:
    """Return a block's repeated edges as runs of up to ``per_row`` that are consecutive both here and at the source."""
    words, starts = _tokenize_into_windows(documents, window)
    _, repeated_hashes, *source_columns = receive_messages(named, 4)
    matches, source_rows = lookup_hashes(
        repeated_hashes, _edge_hashes(words.hashes(), starts, window)
    )
    is_later = (
        _window_doc_ids(documents, words, starts[matches])
        > source_columns[0][source_rows]
    )
    starts = starts[matches[is_later]]
    source_ids, source_blocks, source_starts = (
        column[source_rows[is_later]] for column in source_columns
    )
    run_keys = [
        starts - np.arange(len(starts)),
        source_starts - starts,
        source_blocks,
        source_ids,
        words.owners(starts),
    ]
    run_offsets = np.unique(
        np.concatenate(
            [run_starts(values) for values in (*run_keys, source_starts // per_row)]
        )
    )
    columns = [
        np.full(len(run_offsets), block),
        words.owners(starts[run_offsets]),
        starts[run_offsets],
        np.diff([*run_offsets, len(starts)]),
        source_ids[run_offsets],
        source_blocks[run_offsets],
        source_starts[run_offsets],
    ]
    return pa.table(dict(zip(_EDGE_COLUMNS, columns)))


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Join each node's incoming and outgoing edges, and contract the nodes that are interior to a walk.

    Returns ``block, start`` for the remaining nodes, with the source of the walk that ends there (``left``) and of the
    walk that starts there (``entered``).
    """

    def select_endpoints(alias: str, offset: Column) -> DataFrame:
        source = struct(
            "source_block", "source_id", (col("source_start") + offset).alias("node")
        )
        return edges.select(
            "block",
            "document",
            (col("start") + offset).alias("start"),
            source.alias(alias),
        )

    nodes = select_endpoints("left", col("n_edges")).join(
        select_endpoints("entered", lit(0)), ["block", "document", "start"], "full"
    )
    return nodes.filter(~col("left").eqNullSafe(col("entered")))


def _build_walks(junctions: DataFrame) -> DataFrame:
    """Return ``block, start, n_edges`` and the source of each walk, which runs from one junction to the next."""
    end = lead("start").over(Window.partitionBy("block", "document").orderBy("start"))
    source_columns = (
        "entered.source_block",
        "entered.source_id",
        "entered.node AS source_start",
    )
    with_lengths = junctions.withColumn("n_edges", end - col("start"))
    return with_lengths.filter("entered IS NOT NULL").selectExpr(
        "block", "start", "n_edges", *source_columns
    )


def _split_at_branches(walks: DataFrame, junctions: DataFrame) -> DataFrame:
    """Split walks into non-branching paths. The graph branches wherever one walk ends and another starts."""
    source_key = ["source_block", "source_id"]
    branches = (
        junctions.filter("left IS NOT NULL AND entered IS NOT NULL")
        .select(inline(array("left", "entered")))
        .groupBy(*source_key)
        .agg(sort_array(collect_set("node")).alias("nodes"))
    )
    inner_nodes_expr = "filter(coalesce(nodes, array()), node -> node > source_start AND node < source_start + n_edges)"
    with_split_points = skew_join(walks, branches, source_key, "left").withColumn(
        "cuts",
        expr(
            f"concat(array(source_start), {inner_nodes_expr}, array(source_start + n_edges))"
        ),
    )
    paths_expr = "transform(sequence(1, size(cuts) - 1), i -> struct(cuts[i - 1] AS head, cuts[i] AS tail))"
    return with_split_points.selectExpr("*", f"inline({paths_expr})").selectExpr(
        "block",
        "start + head - source_start AS start",
        "tail - head AS n_edges",
        *source_key,
        "head AS source_start",
    )


def _span_digest(words: TokenizedTexts, start: int, end: int) -> bytes:
    return hashlib.sha256(b" ".join(words.span(start, end))).digest()


def _add_path_digests(
    window: int, block: int, documents: pa.Table, paths: pa.Table
) -> pa.Table:
    words = TokenizedTexts(documents["text"], WHITESPACE_TRANSLATION)
    path_ranges = zip(paths["source_start"].to_pylist(), paths["n_edges"].to_pylist())
    digests = [
        _span_digest(words, start, start + n_edges + window - 1)
        for start, n_edges in path_ranges
    ]
    return paths.select(_PATH_KEY).append_column(
        "spelling", pa.array(digests, pa.binary())
    )


def _remove_verified_spans(
    window: int, block: int, documents: pa.Table, occurrences: pa.Table
) -> pa.Table:
    words = TokenizedTexts(documents["text"], WHITESPACE_TRANSLATION)
    spans = [[] for _ in range(documents.num_rows)]
    for path in occurrences.sort_by("start").to_pylist():
        start, end = path["start"], path["start"] + path["n_edges"] + window - 1
        if _span_digest(words, start, end) == path["spelling"]:
            spans[words.owners(start)].append((start, end, path["source_id"]))

    texts, removed_counts = [], []
    for doc_index, doc_spans in enumerate(spans):
        pieces = []
        next_byte = words.text_starts[doc_index]
        next_word = 0
        n_removed = 0
        for start, end, _ in doc_spans:
            pieces.append(words.raw[next_byte : words.starts[start]])
            n_removed += end - max(start, next_word)
            next_byte, next_word = words.ends[end - 1], end
        texts.append(
            b"".join(
                [*pieces, words.raw[next_byte : words.text_starts[doc_index + 1] - 1]]
            )
        )
        removed_counts.append(n_removed)
    relative_spans = [
        [
            (start - doc_offset, end - doc_offset, source_id)
            for start, end, source_id in doc_spans
        ]
        for doc_spans, doc_offset in zip(spans, words.first.tolist())
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": pa.array(removed_counts, pa.int64()),
            "spans": pa.array(relative_spans, pa.list_(_SPAN)),
        }
    )


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. For each input row, returns ``doc_id``, the
    remaining ``text`` with its whitespace preserved, ``n_words``, ``n_removed`` and the removed ``spans``: possibly
    overlapping word ranges, each with the id of its source document. Window hashes only identify candidates; every
    span is verified against a SHA-256 digest of its source before removal.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id, identical or not, are not
    deduplicated against each other. Rows with a null id have no ordering relative to other rows, so they are left
    unchanged. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    blocks = DocumentBlocks.deal(docs)
    shared_minimisers = blocks.shared_keys(partial(_prefilter_keys, window))
    candidate_edges = blocks.visit(
        shared_minimisers, partial(_emit_candidate_edges, window, blocks.post), MESSAGES
    )
    edge_sources = blocks.answer(
        candidate_edges, 4, partial(_resolve_edge_sources, blocks.post)
    )
    edge_schema = ", ".join(f"{name} BIGINT" for name in _EDGE_COLUMNS)
    edges = materialize(
        blocks.visit(
            edge_sources,
            partial(_find_repeated_edges, window, EDGES_PER_ROW),
            edge_schema,
        )
    )
    junctions = materialize(_find_junctions(edges))
    occurrences = _split_at_branches(_build_walks(junctions), junctions)

    paths = (
        occurrences.select(*_PATH_KEY)
        .distinct()
        .withColumn("receiver", col("source_block"))
    )
    path_schema = (
        "source_block BIGINT, source_start BIGINT, n_edges BIGINT, spelling BINARY"
    )
    path_digests = blocks.visit(paths, partial(_add_path_digests, window), path_schema)
    candidate_spans = skew_join(occurrences, path_digests, _PATH_KEY).withColumnRenamed(
        "block", "receiver"
    )
    return blocks.visit(
        candidate_spans, partial(_remove_verified_spans, window), _RESULT
    )
