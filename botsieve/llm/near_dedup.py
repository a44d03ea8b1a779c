"""Near-duplicate detection using improved consistent weighted sampling (Ioffe, 2010) over TF-IDF weighted word shingles.

Two texts are joined by an edge if they share an LSH bucket and their exact weighted Jaccard similarity meets the
threshold. A duplicate group is a connected component of the resulting graph.

Shingles unique to one document can only lower its similarity scores. They are merged into a single feature with their
combined weight, which preserves all similarities. Documents with too much unique weight cannot match and are pruned.

Bucket members are compared with one pivot rather than pairwise. Members that do not match the pivot are compared
further only if a prefix filter (Xiao et al., 2008) shows that they can reach the threshold. Pages that share a bucket
only because of site boilerplate have no rare shingle in common, so they need no further comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from botsieve.llm.blocks import (
    DocumentBlocks,
    pack_columns,
    receive_messages,
    truncate_hashes,
    unpack_columns,
)
from botsieve.llm.frames import estimate_num_files, mark_kept_documents, materialize
from botsieve.llm.words import (
    WHITESPACE_TRANSLATION,
    GOLDEN_GAMMA,
    TokenizedTexts,
    ngram_hashes,
    lookup_hashes,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)
from botsieve.operators.botnets import connected_components
from botsieve.operators.joins import skew_join
from botsieve.session import estimate_task_count

WEIGHT_UNIT = 1000
TILE_BYTES = 2 << 20

_FEATURES_AT_ONCE = 256
_KEY = pa.struct([("unnamed", pa.bool_()), ("id", pa.int64()), ("variant", pa.int64())])
_VECTORS = "key STRUCT<unnamed: BOOLEAN, id: BIGINT, variant: BIGINT>, vector BINARY, rarity DOUBLE"


@dataclass(frozen=True)
class NearDuplicateRule:
    """Near-duplicate matching parameters. By default, a pair at the threshold shares a band with 99.96% probability.

    A shingle's weight is its term frequency times its inverse document frequency, scaled from ``idf_floor`` (occurs in
    every document) to 1 (occurs in two or fewer). Without a floor, the shingles of a large group of near duplicates
    would get almost no weight and the group would go undetected.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    samples_per_band: int = 5
    idf_floor: float = 0.5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.samples_per_band) < 1:
            raise ValueError("Shingles, bands and samples cannot be empty")
        if not (0 < self.threshold <= 1 and 1 / WEIGHT_UNIT <= self.idf_floor <= 1):
            raise ValueError(
                "The threshold and the floor must be above 0 and at most 1"
            )

    def idf(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return IDF weights as integers scaled by ``WEIGHT_UNIT``, so that sums are order-independent."""
        scaled_log_freq = np.log(np.maximum(doc_frequencies, 2) / 2) / math.log(
            max(n_documents, 3) / 2
        )
        return np.rint(
            WEIGHT_UNIT * (1 - (1 - self.idf_floor) * scaled_log_freq)
        ).astype(np.int64)


def _compute_shingles(documents: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, with per-text offsets. Short texts are padded to one shingle."""
    words = TokenizedTexts(pc.utf8_lower(documents["text"]), WHITESPACE_TRANSLATION)
    lengths = np.maximum(words.counts, width)
    offsets = counts_to_offsets(lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = lengths - width + 1
    return truncate_hashes(
        ngram_hashes(padded, width)[concat_ranges(offsets[:-1], counts)]
    ), counts_to_offsets(counts)


def _distinct_shingles(width: int, documents: pa.Table) -> np.ndarray:
    shingles, offsets = _compute_shingles(documents, width)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles), bool)
    is_first[run_starts(shingles)] = is_first[offsets[:-1]] = True
    return shingles[is_first]


def _build_weighted_vectors(
    rule: NearDuplicateRule,
    n_documents: int,
    block: int,
    documents: pa.Table,
    shared: pa.Table,
) -> pa.Table:
    """Build vectors for the documents that share enough weight with the rest of the corpus to have a near duplicate.

    Each vector packs its features, their weights and their rarities. The feature that merges a document's unique
    shingles has the highest rarity.
    """
    shingles, offsets = _compute_shingles(documents, rule.shingle_words)
    _, shared_hashes, doc_frequencies = receive_messages(shared, 2)
    found, lookup_indices = lookup_hashes(shared_hashes, shingles)
    weights = np.full(len(shingles), WEIGHT_UNIT)
    is_unique = np.ones(len(shingles), bool)
    weights[found], is_unique[found] = (
        rule.idf(doc_frequencies, n_documents)[lookup_indices],
        False,
    )
    totals = np.add.reduceat(weights, offsets[:-1])
    candidates = np.flatnonzero(
        np.add.reduceat(weights * ~is_unique, offsets[:-1]) / totals >= rule.threshold
    )

    vectors = []
    for doc_index in candidates:
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        features = shingles[doc_slice].copy()
        unique_mask = is_unique[doc_slice]
        features[unique_mask] = features[unique_mask.argmax()]
        features, first_indices, inverse = np.unique(
            features, return_index=True, return_inverse=True
        )
        vectors.append(
            pack_columns(
                features,
                np.bincount(inverse, weights[doc_slice]),
                (weights[doc_slice] + unique_mask)[first_indices],
            )
        )
    rarity = (totals / np.diff(offsets))[candidates]
    key = documents["key"].take(candidates).cast(_KEY)
    return pa.table(
        {"key": key, "vector": pa.array(vectors, pa.binary()), "rarity": rarity}
    )


def _unpack_features_and_weights(vector: bytes) -> np.ndarray:
    return unpack_columns(vector, 3)[:2]


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature using consistent weighted sampling.

    The probability that two vectors agree on a sample equals their weighted Jaccard similarity.
    """
    salts = mix64(np.arange(1, n_samples + 1, dtype=np.uint64))
    sample_indices = np.arange(n_samples)
    min_ranks = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_AT_ONCE):
        batch = slice(start, start + _FEATURES_AT_ONCE)
        bits = mix64(features[batch].astype(np.uint64)[:, None] ^ salts)
        uniform = (
            bits.view(np.uint16).reshape(*bits.shape, 4) + np.float32(0.5)
        ) / np.float32(1 << 16)
        step = -np.log(uniform[..., 0] * uniform[..., 1])
        scale = -np.log(uniform[..., 2] * uniform[..., 3])
        phase = ((bits * GOLDEN_GAMMA) >> np.uint64(40)).astype(
            np.float32
        ) / np.float32(1 << 24)
        level = np.floor(
            np.log(weights[batch].astype(np.float32))[:, None] / step + phase
        )
        rank = np.log(scale) - step * (level - phase + 1)
        min_index = rank.argmin(axis=0), sample_indices
        is_new_min = rank[min_index] < min_ranks
        min_ranks[is_new_min] = rank[min_index][is_new_min]
        samples[is_new_min] = mix64(
            bits[min_index] + level[min_index].astype(np.uint64)
        )[is_new_min]
    return samples


def _lsh_buckets(rule: NearDuplicateRule, vectors: pa.Array) -> pa.Array:
    """Return one LSH bucket per band for each vector. Each sample has its own salt, so bands do not collide."""
    n_samples = rule.bands * rule.samples_per_band
    signatures = np.array(
        [
            weighted_minhash(*_unpack_features_and_weights(vector), n_samples)
            for vector in vectors.to_pylist()
        ],
        np.uint64,
    )
    buckets = signatures.reshape(-1, rule.samples_per_band).sum(axis=1).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * rule.bands, buckets)


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return ``sum(min weights) / sum(max weights)`` for two matrices of features and weights."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    intersection = np.minimum(left[1, left_indices], right[1, right_indices]).sum()
    return intersection / (left[1].sum() + right[1].sum() - intersection)


def _find_pivot_edges(
    members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Compare each bucket member with the bucket's pivot only, and return the pairs that meet the threshold as edges."""

    @arrow_udf("double")
    def similarity(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        pairs = zip(left_vectors.to_pylist(), right_vectors.to_pylist())
        return pa.array(
            [
                weighted_jaccard(
                    _unpack_features_and_weights(left),
                    _unpack_features_and_weights(right),
                )
                for left, right in pairs
            ],
            pa.float64(),
        )

    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    pivots = nodes.select(
        col("node").alias("pivot"), col("vector").alias("pivot_vector")
    )
    vector_pairs = skew_join(
        pairs.join(nodes.select("node", "vector"), "node"), pivots, ["pivot"]
    )
    matches = vector_pairs.filter(similarity("vector", "pivot_vector") >= threshold)
    return matches.select(
        greatest("node", "pivot").alias("child"), least("node", "pivot").alias("parent")
    )


def _link_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Compare a tile's probes with its targets, and return a minimal set of edges connecting the matching groups.

    Pairs that share an earlier band are skipped, since they are compared in that band.
    """
    vectors = [
        _unpack_features_and_weights(vector) for vector in tile["vector"].to_pylist()
    ]
    sizes = np.array([vector.shape[1] for vector in vectors])
    offsets = counts_to_offsets(sizes)
    features, weights = np.hstack(vectors)
    features = np.unique(features, return_inverse=True)[1]
    totals = np.add.reduceat(weights, offsets[:-1])
    groups = tile["group"].to_numpy().copy()
    is_pending = tile["is_target"].to_numpy().copy()
    earlier_buckets = np.array(tile["buckets"].to_pylist())[
        :, : tile["band"][0].as_py()
    ]
    probe_weights = np.zeros(features.max() + 1, np.int64)
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_pending[probe] = False
        targets = np.flatnonzero(
            is_pending
            & (groups != groups[probe])
            & (earlier_buckets != earlier_buckets[probe]).all(axis=1)
        )
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        target_indices = concat_ranges(offsets[targets], sizes[targets])
        probe_weights[features[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(
                probe_weights[features[target_indices]], weights[target_indices]
            ),
            counts_to_offsets(sizes[targets])[:-1],
        )
        probe_weights[features[probe_slice]] = 0
        matches = targets[
            intersection / (totals[probe] + totals[targets] - intersection) >= threshold
        ]
        merged = np.union1d(groups[matches], groups[probe])
        edges += [{"child": group, "parent": merged[0]} for group in merged[1:]]
        groups[np.isin(groups, merged)] = merged[0]
    return pa.Table.from_pylist(
        edges, pa.schema([("child", pa.int64()), ("parent", pa.int64())])
    )


def _with_group(
    df: DataFrame, roots: DataFrame, node: str, group_col: str
) -> DataFrame:
    joined = skew_join(df, roots.withColumnRenamed("child", node), [node], "left")
    return joined.withColumn(group_col, coalesce("parent", node)).drop("parent")


def compute_filter_prefix(vector: np.ndarray, threshold: float) -> np.ndarray:
    """Return a vector's prefix: the features that could be the rarest one it shares with a similar vector.

    Each feature comes with the vector's total weight and the maximum total weight of such a match. The overlap is at
    most the weight remaining from that feature onwards, and must be at least ``threshold / (1 + threshold)`` of the
    two totals combined.
    """
    features, weights, rarities = vector[:, np.argsort(-vector[2], kind="stable")]
    total = weights.sum()
    max_match_total = (
        (total - counts_to_offsets(weights)[:-1]) * (1 + threshold) / threshold - total
    ).astype(np.int64) + 1
    in_prefix = (max_match_total >= threshold * total) & (rarities <= WEIGHT_UNIT)
    return np.stack([features, np.full_like(features, total), max_match_total])[
        :, in_prefix
    ]


def _build_candidate_clusters(
    candidates: DataFrame, threshold: float, n_files: int | None = None
) -> DataFrame | None:
    """Cluster the ``node, group, vector`` rows that may match a node in another group.

    Returns ``node, circle``, where ``circle`` is the cluster id, or None if there are no such rows. Similar nodes are
    always assigned to the same cluster.
    """

    @arrow_udf("array<struct<feature: bigint, total: bigint, reach: bigint>>")
    def compute_prefixes(vectors: pa.Array) -> pa.Array:
        prefixes = [
            compute_filter_prefix(unpack_columns(vector, 3), threshold)
            for vector in vectors.to_pylist()
        ]
        values = pa.StructArray.from_arrays(
            list(np.hstack(prefixes)), ["feature", "total", "reach"]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets([prefix.shape[1] for prefix in prefixes]), values
        )

    with_prefixes = materialize(
        candidates.select("node", "group", compute_prefixes("vector").alias("prefix"))
    )
    entries = with_prefixes.select("node", "group", inline("prefix"))
    # In a matching pair, the lower-weight vector's upper bound (reach) must cover the other's total, and hence its own.
    min_totals = (
        entries.filter("reach >= total")
        .groupBy("feature")
        .agg(F.min("total").alias("lightest"))
    )
    viable_entries = skew_join(entries, min_totals, ["feature"]).filter(
        "reach >= lightest"
    )
    feature_roots = viable_entries.groupBy("feature").agg(
        F.min("node").alias("parent"), expr("min(group) < max(group) AS is_mixed")
    )
    cross_group_entries = skew_join(
        viable_entries, feature_roots.filter("is_mixed"), ["feature"]
    )
    edges = materialize(
        cross_group_entries.selectExpr("node AS child", "parent").distinct(), n_files
    )
    if edges.isEmpty():
        return None
    roots = connected_components(edges.filter("child > parent"), n_files)
    return _with_group(
        edges.selectExpr("child AS node").distinct(), roots, "node", "circle"
    )


def _find_remaining_edges(
    members: DataFrame,
    nodes: DataFrame,
    roots: DataFrame,
    threshold: float,
    n_files: int | None = None,
) -> DataFrame:
    """Find the edges missed by the pivot pass, which involve members outside their pivot's group (``is_stray``).

    Each bucket is split by candidate cluster, and members without a cluster are dropped. The rest are partitioned into
    slices of bounded size. Each slice of unmatched members is compared with itself and every later slice, using one
    tile per pair of slices.
    """
    non_pivots = _with_group(members.filter("node != pivot"), roots, "node", "group")
    non_pivots = _with_group(non_pivots, roots, "pivot", "pivot_group").withColumn(
        "is_stray", expr("group != pivot_group")
    )
    mixed_buckets = (
        non_pivots.groupBy("bucket")
        .agg(expr("min(group) < max(group) AS is_mixed"))
        .filter("is_mixed")
    )
    non_pivots = materialize(skew_join(non_pivots, mixed_buckets, ["bucket"]), n_files)
    clusters = _build_candidate_clusters(
        non_pivots.select("node", "group").distinct().join(nodes, "node"),
        threshold,
        n_files,
    )
    if clusters is None:
        return roots.limit(0)
    non_pivots = non_pivots.join(clusters, "node").withColumn(
        "bucket", xxhash64("bucket", "circle")
    )
    slice_counts = non_pivots.groupBy("bucket").agg(
        expr(f"ceil(sum(if(is_stray, n_bytes, 0)) / {TILE_BYTES}) AS n_stray_slices"),
        expr(f"ceil(sum(if(is_stray, 0, n_bytes)) / {TILE_BYTES}) AS n_other_slices"),
        count("*").alias("n_members"),
    )
    sliced = skew_join(
        non_pivots,
        slice_counts.filter("n_stray_slices > 0 AND n_members > 1"),
        ["bucket"],
    ).withColumn(
        "slice",
        expr(
            "if(is_stray, pmod(hash(node), n_stray_slices), n_stray_slices + pmod(hash(node), n_other_slices))"
        ),
    )
    paired_slices = expr(
        "sequence(0L, n_stray_slices + if(is_stray, n_other_slices, 0) - 1)"
    )
    tile_assignments = sliced.withColumn("partner", explode(paired_slices)).select(
        "node",
        "group",
        "band",
        xxhash64(
            "bucket", least("slice", "partner"), greatest("slice", "partner")
        ).alias("tile"),
        expr("slice <= partner AS is_probe"),
        expr("slice >= partner AS is_target"),
    )
    tiles = tile_assignments.join(
        nodes.select("node", "vector", "buckets"), "node"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _link_tile(threshold, tile), "child BIGINT, parent BIGINT"
    )


def _find_duplicate_components(nodes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return ``child, parent`` rows mapping each matched node to the smallest node id in its connected component."""
    banded = nodes.selectExpr(
        "node",
        "rarity",
        "length(vector) AS n_bytes",
        "posexplode(buckets) AS (band, bucket)",
    )
    # Use the member with the most common shingles as the pivot: it is most likely the original, and closest to the rest.
    pivots = banded.groupBy("bucket").agg(
        F.min(struct("rarity", "node"))["node"].alias("pivot"),
        count("*").alias("n_members"),
    )
    candidate_buckets = pivots.filter("n_members > 1").drop("n_members")
    n_files = estimate_num_files(nodes, rule.bands)
    members = materialize(
        skew_join(banded.drop("rarity"), candidate_buckets, ["bucket"]), n_files
    )
    roots = connected_components(
        materialize(_find_pivot_edges(members, nodes, rule.threshold), n_files), n_files
    )
    remaining_edges = materialize(
        _find_remaining_edges(members, nodes, roots, rule.threshold, n_files), n_files
    )
    return (
        roots
        if remaining_edges.isEmpty()
        else connected_components(roots.unionByName(remaining_edges), n_files)
    )


def mark_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Add ``keep_id, group_size, kept``, marking the smallest-id document in each near-duplicate group as kept.

    Texts are lower-cased and split on ASCII whitespace. Document frequencies are computed over all rows.

    A text shorter than a shingle is treated as one shingle, so it matches only exact duplicates; null and empty texts
    form one group. Texts are never truncated. Null ids sort last, and ties are broken by a hash of the text. Duplicate
    rows are all counted, but only one is kept. Existing columns with the output names are overwritten, all others pass
    through, and empty input produces empty output.
    """
    blocks = DocumentBlocks.deal(docs)
    shared = blocks.shared_keys(partial(_distinct_shingles, rule.shingle_words))
    weighted_vectors = blocks.visit(
        shared, partial(_build_weighted_vectors, rule, blocks.n_documents), _VECTORS
    )
    vectors = materialize(
        weighted_vectors.withColumn("digest", unhex(sha2("vector", 256)))
    )

    @arrow_udf("array<bigint>")
    def compute_buckets(packed_vectors: pa.Array) -> pa.Array:
        return _lsh_buckets(rule, packed_vectors)

    distinct_vectors = vectors.groupBy("digest").agg(
        any_value("vector").alias("vector"), F.min("rarity").alias("rarity")
    )
    nodes = materialize(
        distinct_vectors.withColumns(
            {
                "buckets": compute_buckets("vector"),
                "node": monotonically_increasing_id(),
            }
        )
    )
    groups = _with_group(
        nodes.select("digest", "node"),
        _find_duplicate_components(nodes, rule),
        "node",
        "group",
    )
    row_counts = vectors.groupBy("key", "digest").agg(count("*").alias("n_rows"))
    members = skew_join(row_counts, groups, ["digest"])
    representatives = members.groupBy("group").agg(
        F.min("key").alias("leader"), F.sum("n_rows").alias("group_size")
    )
    n_files = estimate_task_count(docs.sparkSession, blocks.n_documents)
    return mark_kept_documents(
        docs, skew_join(members, representatives, ["group"]), n_files
    )
