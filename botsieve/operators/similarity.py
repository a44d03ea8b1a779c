"""Set similarity join that finds pairs of bot IPs targeting nearly the same URLs.

The join is exact. It uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008): with all sets ordered rarest URL first, two similar sets must share a URL in their
prefixes. Popular URLs sort last and so generate no candidates. Spurious candidates are pruned inside the join using
the bound of Sandes et al., "Bitmap Filter" (2020), and identical sets are deduplicated before the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from botsieve.operators.botnets import extract_bot_targets
from botsieve.operators.joins import salted_join, skew_join
from botsieve.operators.rules import WindowRule
from botsieve.session import truncate_lineage

_BANDS_PER_RARITY = 256
_ADDRESSES_PER_CHUNK = 256
_PAIRS_PER_TASK = 5_000_000
_BITMAP_WORDS = 4

# Prevents rounding errors from making a filter stricter than the threshold. The final check needs no tolerance.
_EPSILON = 1e-9


def _deduplicate_sets(targets: DataFrame, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Return ``ip, set_id, size`` for each IP, and ``set_id, size, target`` for each distinct set of targets.

    Sets are identified by their size and a 128-bit fingerprint, which avoids collecting a whole set in one task.
    """
    fingerprints = targets.groupBy("ip").agg(
        count("*").alias("size"),
        *(expr(f"bit_xor(xxhash64({seed}, target)) AS hash{seed}") for seed in (0, 1)),
    )
    set_id = unhex(md5(concat_ws(",", "size", "hash0", "hash1")))
    members = truncate_lineage(
        fingerprints.filter(col("size") >= min_size).select(
            "ip", set_id.alias("set_id"), "size"
        )
    )
    representatives = members.groupBy("set_id", "size").agg(F.min("ip").alias("ip"))
    return members, truncate_lineage(
        skew_join(targets, representatives, ["ip"]).drop("ip")
    )


def _with_suffix_bound(sets: DataFrame) -> DataFrame:
    """Keep targets found in multiple sets and add ``remainder``, an upper bound on the suffix length from each target.

    Targets are ordered by band, which combines a frequency bucket and a hash. Counting per band instead of ranking
    each target keeps the window partition small for sets of any size.
    """
    target_frequencies = (
        sets.groupBy("target").agg(count("*").alias("holders")).filter("holders > 1")
    )
    band = floor(4 * log2("holders")) * _BANDS_PER_RARITY + pmod(
        xxhash64("target"), lit(_BANDS_PER_RARITY)
    )
    banded_targets = skew_join(
        sets, target_frequencies.select("target", band.alias("band")), ["target"]
    )
    suffix_window = Window.partitionBy("set_id").orderBy(desc("band"))
    suffix_bound = F.sum("count").over(suffix_window).alias("remainder")
    band_bounds = (
        banded_targets.groupBy("set_id", "band")
        .count()
        .select("set_id", "band", suffix_bound)
    )
    return skew_join(banded_targets, band_bounds, ["set_id", "band"]).drop("band")


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Return ``set_id, bitmap``, where each target toggles one bit.

    The Hamming distance between two bitmaps is at most the size of the symmetric difference of their sets.
    """
    bit_index = f"pmod(xxhash64(target), {64 * _BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    word_exprs = (
        f"bit_xor(if({bit_index} div 64 = {word_index}, {bit_mask}, 0))"
        for word_index in range(_BITMAP_WORDS)
    )
    return sets.groupBy("set_id").agg(expr(f"array({', '.join(word_exprs)}) AS bitmap"))


def _generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``large_id, small_id, sizes`` for pairs of distinct sets that pass all pruning filters."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    prefixes = _with_suffix_bound(sets).filter(
        col("remainder") >= (threshold - _EPSILON) * col("size")
    )
    probe_prefixes = truncate_lineage(
        skew_join(prefixes, _build_bitmaps(sets), ["set_id"])
    )

    def alias_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            "target",
            f"set_id AS {side}_id",
            f"size AS {side}",
            f"remainder AS {side}_rest",
            f"bitmap AS {side}_bits",
        )

    index_prefixes = probe_prefixes.filter(
        col("remainder") >= 2 * min_overlap_ratio * col("size")
    )
    total_size = col("large") + col("small")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(large_bits[{n}] ^ small_bits[{n}])"
            for n in range(_BITMAP_WORDS)
        )
    )
    max_overlap = least("large_rest", "small_rest", (total_size - hamming_distance) / 2)
    return (
        salted_join(
            alias_join_side(probe_prefixes, "large"),
            alias_join_side(index_prefixes, "small"),
            ["target"],
            spread_by="large_id",
        )
        .filter(max_overlap >= min_overlap_ratio * total_size)
        .filter("large > small OR (large = small AND large_id > small_id)")
        .select("large_id", "small_id", total_size.alias("sizes"))
        .distinct()
    )


def _find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``large_id, small_id, shared_urls, similarity`` for pairs of distinct sets that meet the threshold."""
    candidates = _generate_candidate_pairs(sets, threshold)
    small_targets = skew_join(
        candidates, sets.selectExpr("set_id AS small_id", "target"), ["small_id"]
    )
    return (
        skew_join(
            small_targets,
            sets.selectExpr("set_id AS large_id", "target"),
            ["large_id", "target"],
            "left_semi",
        )
        .groupBy("large_id", "small_id", "sizes")
        .agg(count("*").alias("shared_urls"))
        .withColumn(
            "similarity", col("shared_urls") / (col("sizes") - col("shared_urls"))
        )
        .filter(col("similarity") >= threshold)
        .drop("sizes")
    )


def find_similar_target_sets(
    targets: DataFrame, threshold: float = 0.5, min_targets: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the compact form of ``find_similar_target_pairs``, where IPs with identical targets share one set.

    Returns ``ip, set_id, size`` for each IP, and ``large_id, small_id, shared_urls, similarity`` for the pairs of sets
    that meet the threshold. A set shared by multiple IPs is paired with itself.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1: {threshold}"
        )
    members, sets = _deduplicate_sets(targets, min_targets)
    shared_sets = members.groupBy("set_id", "size").count().filter("count > 1")
    self_pairs = shared_sets.select("set_id", "set_id", "size", lit(1.0))
    return members, truncate_lineage(
        _find_similar_sets(sets, threshold).union(self_pairs)
    )


def find_similar_target_pairs(
    targets: DataFrame, threshold: float = 0.5, min_targets: int = 5
) -> DataFrame:
    """Return all pairs ``ip_a < ip_b`` whose target sets have a Jaccard similarity of at least ``threshold``.

    ``targets`` must contain distinct ``ip, target`` rows. Each set's IPs are split into chunks, and the chunk pairs are
    repartitioned with a partition count based on the number of rows they will produce.
    """
    members, set_pairs = find_similar_target_sets(targets, threshold, min_targets)
    chunk_counts = members.groupBy("set_id").agg(
        ceil(count("*") / _ADDRESSES_PER_CHUNK).alias("n_squads")
    )
    chunks = truncate_lineage(
        skew_join(members, chunk_counts, ["set_id"])
        .groupBy("set_id", pmod(F.hash("ip"), col("n_squads")).alias("squad"))
        .agg(collect_list("ip").alias("ips"))
    )
    with_large_chunks = skew_join(
        set_pairs, chunks.toDF("large_id", "large_squad", "ones"), ["large_id"]
    )
    chunk_pairs = skew_join(
        with_large_chunks,
        chunks.toDF("small_id", "small_squad", "others"),
        ["small_id"],
    )
    num_pairs = (
        chunk_pairs.selectExpr("sum(bigint(size(ones)) * size(others))").first()[0] or 0
    )
    num_partitions = max(
        targets.sparkSession.sparkContext.defaultParallelism,
        num_pairs // _PAIRS_PER_TASK,
    )
    return (
        chunk_pairs.repartition(
            num_partitions, "large_id", "large_squad", "small_id", "small_squad"
        )
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter("large_id != small_id OR one < other")
        .selectExpr(
            "least(one, other) AS ip_a",
            "greatest(one, other) AS ip_b",
            "shared_urls",
            "similarity",
        )
    )


def similar_bot_pairs(
    clicks: DataFrame,
    threshold: float = 0.5,
    min_targets: int = 5,
    rule: WindowRule = WindowRule(),
) -> DataFrame:
    """Return pairs of IPs whose bot clicks targeted similar sets of at least ``min_targets`` URLs."""
    targets = (
        extract_bot_targets(clicks, rule)
        .filter(col("target").isNotNull())
        .select("ip", "target")
        .distinct()
    )
    return find_similar_target_pairs(truncate_lineage(targets), threshold, min_targets)
