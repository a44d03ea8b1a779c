"""Graph analysis that finds coordinated IP addresses through the URLs they share.

A popular URL has many visitors, so pairwise edges between them are never generated. Visitors are instead linked
through the URL itself or through one representative IP.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from botsieve.functions.epoch import SECONDS_PER_MINUTE, floor_div
from botsieve.functions.identifiers import text_digest
from botsieve.operators.joins import skew_join
from botsieve.operators.rules import WindowRule, detect_bots_windowed
from botsieve.operators.timeline import SECOND_KEY
from botsieve.operators.windows import compute_peak_counts
from botsieve.session import truncate_lineage

NEIGHBOURS_PER_ROW = 4_096

_ITERATIONS_PER_CHECKPOINT = 3


def extract_bot_targets(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return ``ip, event_time, target`` for every bot click, where ``target`` is a digest of its URL, or null."""
    labelled = detect_bots_windowed(clicks.select(*SECOND_KEY, "url"), rule)
    return labelled.filter("is_bot").select(
        *SECOND_KEY, text_digest("url").alias("target")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return skew_join(edges, min_neighbours, ["parent"], "left").select(
        "child", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return (
        skew_join(edges, min_neighbours, ["child"])
        .select(new_child.alias("child"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.max("is_child").alias("is_child"), count("*").alias("edges"))
        .filter("is_child = 1 AND edges > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame, n_files: int | None = None) -> DataFrame:
    """Reduce ``child, parent`` edges, with ``parent < child``, to one edge from each node to its component's minimum.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
    runs until convergence, which takes a number of iterations roughly logarithmic in the longest path.
    The edge count never grows, so an ``n_files`` sized for the input is sufficient for every iteration.
    """
    edges = truncate_lineage(edges.distinct(), n_files)
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)), n_files)
    return edges


def botnet_components(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Group bot IPs into connected components, linking IPs that attacked the same URL in the same minute."""
    attacks = truncate_lineage(
        extract_bot_targets(clicks, rule)
        .groupBy(
            "ip", "target", floor_div("event_time", SECONDS_PER_MINUTE).alias("minute")
        )
        .agg(count("*").alias("clicks"))
    )
    targeted_attacks = attacks.filter(col("target").isNotNull())
    representatives = targeted_attacks.groupBy("target", "minute").agg(
        F.min("ip").alias("parent"), count("*").alias("attackers")
    )
    shared_attacks = skew_join(
        targeted_attacks, representatives.filter("attackers > 1"), ["target", "minute"]
    )
    edges = shared_attacks.selectExpr("ip AS child", "parent")
    roots = connected_components(edges.filter("child > parent")).withColumnRenamed(
        "child", "ip"
    )
    members = (
        attacks.groupBy("ip")
        .agg(F.sum("clicks").alias("clicks"))
        .join(roots, "ip", "left")
        .select("ip", coalesce("parent", "ip").alias("botnet_id"), "clicks")
    )
    botnets = members.groupBy("botnet_id").agg(
        count("*").alias("botnet_size"), F.sum("clicks").alias("botnet_clicks")
    )
    return skew_join(members, botnets, ["botnet_id"]).select(
        "ip", "botnet_id", "botnet_size", "botnet_clicks"
    )


def _assign_node_ids(nodes: DataFrame, name: str) -> DataFrame:
    """Add a numeric surrogate key to each node. The result is checkpointed because the IDs are non-deterministic."""
    return truncate_lineage(nodes.withColumn(name, monotonically_increasing_id()))


def _build_adjacency_lists(
    edges: DataFrame, node: str, neighbour: str, *extra_cols: str
) -> DataFrame:
    """Return ``node, degree, neighbours`` and ``extra_cols``, with up to roughly ``NEIGHBOURS_PER_ROW`` per row."""
    degree = col(f"{node}_degree")
    bucket = pmod(xxhash64(neighbour), ceil(degree / NEIGHBOURS_PER_ROW))
    grouped = edges.groupBy(
        col(node).alias("node"),
        degree.alias("degree"),
        *extra_cols,
        bucket.alias("lot"),
    )
    return truncate_lineage(
        grouped.agg(sort_array(collect_list(neighbour)).alias("neighbours")).drop("lot")
    )


def _with_totals(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """Sort-merge join ``totals`` even if small: a broadcast would collect them to the driver in every iteration."""
    return skew_join(nodes, totals.hint("merge"), ["node"])


def _sum_neighbour_scores(adjacency: DataFrame, score: Column) -> DataFrame:
    """Return ``node, total``, where ``total`` is the sum of the scores of the node's neighbours."""
    messages = adjacency.select(score.alias("score"), "neighbours").select(
        "score", explode("neighbours").alias("node")
    )
    return messages.groupBy("node").agg(F.sum("score").alias("total"))


def propagate_suspicion(
    clicks: DataFrame,
    iterations: int = 10,
    restart: float = 0.15,
    rule: WindowRule = WindowRule(),
) -> DataFrame:
    """Propagate a suspicion score from detected IPs through shared URLs. Returns ``ip, is_detected, score``.

    In each iteration, a URL gets the mean score of its IPs. Each IP then gets a weighted average of its URLs' mean
    score and, with weight ``restart``, its initial score, which is 1 if it was detected and 0 otherwise.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    clicks_with_url = clicks.filter(col("url").isNotNull())
    visits = truncate_lineage(
        clicks_with_url.select("ip", text_digest("url").alias("url")).distinct()
    )
    seed_score = (col("peak_count") >= rule.threshold).cast("double")
    seeds = compute_peak_counts(clicks, rule).select("ip", seed_score.alias("base"))
    addresses = _assign_node_ids(
        visits.groupBy("ip").agg(count("*").alias("address_degree")).join(seeds, "ip"),
        "address",
    )
    targets = _assign_node_ids(
        visits.groupBy("url").agg(count("*").alias("target_degree")), "target"
    )
    edges = truncate_lineage(
        skew_join(
            skew_join(visits, addresses, ["ip"]).drop("ip"), targets, ["url"]
        ).drop("url")
    )
    address_adjacency = _build_adjacency_lists(edges, "address", "target", "base")
    target_adjacency = _build_adjacency_lists(edges, "target", "address")

    mean_score = col("total") / col("degree")
    updated_score = restart * col("base") + (1 - restart) * mean_score
    scored, score = address_adjacency, col("base")
    for iteration in range(1, iterations + 1):
        totals = _sum_neighbour_scores(
            _with_totals(target_adjacency, _sum_neighbour_scores(scored, score)),
            mean_score,
        )
        if iteration < iterations and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            totals = truncate_lineage(totals)
        scored = _with_totals(address_adjacency, totals)
        score = updated_score
    address_nodes = addresses.withColumnsRenamed(
        {"address": "node", "address_degree": "degree"}
    )
    return _with_totals(address_nodes, totals).select(
        "ip",
        (col("base") > 0).alias("is_detected"),
        least(updated_score, lit(1.0)).alias("score"),
    )
