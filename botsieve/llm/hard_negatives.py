"""Hard negative mining for contrastive training: find rows of another label that score near, but below, a positive.

Vectors are quantised to integers and scored exactly, so results do not depend on hardware or partitioning. The corpus
is packed into blocks within each partition, and every corpus block is scored against every anchor block. Each block
pair emits only its local top k, and a ranking per anchor selects the global top k. The search runs twice: first for
the positives, then for the negatives within the score window derived from each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from botsieve.functions.epoch import LONG_MAX
from botsieve.llm.blocks import pack_columns, unpack_columns
from botsieve.llm.frames import materialize
from botsieve.llm.residues import inner_products, select_primes, to_residues
from botsieve.operators.joins import lookup_join

_SCORES_PER_BATCH = 1 << 18
_MIN_WIDTH = 64
_CANDIDATES_SCHEMA = "anchor BIGINT, window BIGINT, vec_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class MiningConfig:
    """Hard negative mining settings. A vector component ``x`` is quantised to ``floor(scale * x)``.

    Each anchor gets its top ``positives``, and each positive the top ``negatives`` that score from ``low_percent`` to
    ``high_percent`` of its score. A block holds about ``block_values`` components; its size does not affect results.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_values: int = 1 << 19

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_values) < 1:
            raise ValueError(f"Counts and sizes must be positive: {self}")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(f"The window must lie between 0 and 100 percent: {self}")


def _quantise_vectors(vectors: pa.Array, scale: int) -> np.ndarray:
    """Quantise vectors into the rows of an integer matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= 2**62:
        raise OverflowError("A component does not fit 64 bits; use a smaller scale")
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pack_blocks(
    scale: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``width, packed`` for each corpus block, packing its ids, labels and vector components in id order."""
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            rows = batch.slice(start, block_rows).sort_by("vec_id")
            matrix = _quantise_vectors(rows["vector"], scale)
            packed = pack_columns(
                rows["vec_id"].to_numpy(), rows["label"].to_numpy(), *matrix.T
            )
            yield pa.record_batch({"width": [matrix.shape[1]], "packed": [packed]})


def top_k_per_window(
    scores: np.ndarray, windows: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and top ``k`` score positions of each non-empty ``low, high`` window. Ties break by position."""
    sorted_scores = np.sort(scores)
    ends = np.searchsorted(sorted_scores, windows[:, 1], side="right")
    starts = np.maximum(np.searchsorted(sorted_scores, windows[:, 0]), ends - k)
    for window in np.flatnonzero(starts < ends):
        candidates = np.flatnonzero(
            (scores >= sorted_scores[starts[window]]) & (scores <= windows[window, 1])
        )
        yield window, candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _search_block(
    anchors: pa.Array, block: np.ndarray, scale: int, same_label: bool, k: int
) -> np.ndarray:
    """Return the ``_CANDIDATES_SCHEMA`` columns for one block's top ``k`` rows per anchor and score window."""
    anchors = anchors.sort(by="label")
    anchor_keys, anchor_ids, anchor_labels = (
        anchors.field(name).to_numpy() for name in ("anchor", "vec_id", "label")
    )
    windows = [
        np.array(bounds, np.int64) for bounds in anchors.field("windows").to_pylist()
    ]
    ids = block[0]
    labels = block[1]
    queries = _quantise_vectors(anchors.field("vector"), scale)
    width = min(queries.shape[1], len(block) - 2)
    matrices = queries[:, :width], np.ascontiguousarray(block[2 : 2 + width].T)
    primes = select_primes(*matrices)
    query_residues, block_residues = (
        to_residues(matrix, primes) for matrix in matrices
    )

    results = [np.empty((4, 0), np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        rows = (
            np.flatnonzero(np.isin(labels, anchor_labels[batch]))
            if same_label
            else slice(None)
        )
        candidate_ids = ids[rows]
        candidate_labels = labels[rows]
        for i, scores in enumerate(
            inner_products(query_residues[:, batch], block_residues[:, rows], primes),
            start,
        ):
            label_matches = candidate_labels == anchor_labels[i]
            eligible = np.flatnonzero(
                label_matches & (candidate_ids != anchor_ids[i])
                if same_label
                else ~label_matches
            )
            for window, positions in top_k_per_window(scores[eligible], windows[i], k):
                top_idx = eligible[positions]
                results.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_keys[i],
                            window,
                            candidate_ids[top_idx],
                            scores[top_idx],
                        )
                    )
                )
    return np.hstack(results)


@dataclass(frozen=True)
class _BlockSearchIndex:
    """An index of ``n_rows`` vectors packed into ``blocks``, queried with anchors in ``n_anchor_blocks`` buckets."""

    blocks: DataFrame
    n_rows: int
    n_anchor_blocks: int
    scale: int

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return ``_CANDIDATES_SCHEMA`` plus ``rank`` for the top ``k`` rows in each of the anchors' ``windows``.

        The anchors are broadcast if their measured size is small. Otherwise both sides are shuffled, and each anchor
        block is replicated across as many tasks as the corpus needs.
        """
        scale = self.scale

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for anchor_block, width, packed in zip(
                    batch["anchors"], batch["width"], batch["packed"]
                ):
                    block = unpack_columns(packed.as_py(), width.as_py() + 2)
                    candidates = _search_block(
                        anchor_block.values, block, scale, same_label, k
                    )
                    yield pa.record_batch(
                        list(candidates), ["anchor", "window", "vec_id", "score"]
                    )

        anchor_list = collect_list(
            struct("anchor", "vec_id", "label", "vector", "windows")
        ).alias("anchors")
        anchor_buckets = anchors.groupBy(
            pmod(F.hash("anchor"), lit(self.n_anchor_blocks)).alias("lot")
        )
        replicated_blocks = self.blocks.withColumn(
            "lot", explode(sequence(lit(0), lit(self.n_anchor_blocks - 1)))
        )
        block_pairs = lookup_join(
            replicated_blocks,
            anchor_buckets.agg(anchor_list, lit(self.n_rows).alias("weight")),
            ["lot"],
        )
        rank = row_number().over(
            Window.partitionBy("anchor", "window").orderBy(desc("score"), "vec_id")
        )
        return (
            block_pairs.mapInArrow(search_partition, _CANDIDATES_SCHEMA)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine hard negatives from ``vec_id, embedding, label`` for each row that satisfies ``is_anchor``.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score, then ascending
    id. Positives are other rows with the anchor's label, and negatives have a different label. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. A positive that scores below 0 has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Vectors may have any
    length: missing components count as 0, so an empty vector scores 0. Scores that overflow 64 bits raise an error.
    Rows that share an id, identical or not, are separate candidates but never each other's positives, and duplicate
    anchors are mined once. Other columns are ignored. The result is empty if there are no rows or no anchors.
    """
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    columns = [
        col("vec_id").cast("long"),
        xxhash64("label").alias("label"),
        col("embedding").alias("vector"),
    ]
    corpus = valid_df.select(*columns)
    distinct_anchors = valid_df.filter(is_anchor).select(*columns).distinct()
    anchors = materialize(
        distinct_anchors.withColumn("anchor", monotonically_increasing_id())
    )

    n_rows, n_anchors, width = valid_df.agg(
        count("*"), count_if(is_anchor), F.max(size("embedding"))
    ).first()
    block_rows = max(1, config.block_values // max(width or 0, _MIN_WIDTH))
    blocks = corpus.mapInArrow(
        partial(_pack_blocks, config.scale, block_rows), "width BIGINT, packed BINARY"
    )
    index = _BlockSearchIndex(blocks, n_rows, n_anchors // block_rows + 1, config.scale)

    unbounded_window = lit([[-LONG_MAX, LONG_MAX]])
    positives = materialize(
        index.best(
            anchors.withColumn("windows", unbounded_window), True, config.positives
        )
    )
    one_percent = col("score").cast("decimal(20)") / 100
    low = ceil(one_percent * config.low_percent)
    high = floor(one_percent * config.high_percent)
    bounds = struct("rank", array(low, high).cast("array<bigint>").alias("bounds"))
    windows = positives.groupBy("anchor").agg(
        sort_array(collect_list(bounds))["bounds"].alias("windows")
    )
    negatives = index.best(anchors.join(windows, "anchor"), False, config.negatives)

    pairs = positives.selectExpr(
        "anchor",
        "rank - 1L AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    pairs_with_ids = pairs.join(
        anchors.selectExpr("anchor", "vec_id AS anchor_id"), "anchor"
    )
    return negatives.join(pairs_with_ids, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
