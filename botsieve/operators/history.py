"""Transformations on the click history: merging writes, correcting verdicts and auditing against the registry."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from botsieve.operators.decoding import LATENESS_S, is_on_time
from botsieve.operators.joins import lookup_join
from botsieve.operators.registry import TTL_S, filter_recent_bot_clicks
from botsieve.operators.rules import WindowRule, detect_bots_windowed, with_second_flags
from botsieve.operators.timeline import (
    count_clicks_per_second,
    assign_time_blocks,
    drop_block_overlap,
)

HISTORY_KEY = ("ip", "event_time", "event_id")
PROVENANCE_COLUMNS = ("first_batch_id", "last_batch_id", "write_count")

MergePolicy = Literal["any", "latest"]


def as_versions(writes: DataFrame) -> DataFrame:
    """Convert writes, which must be unique per key and ``batch_id``, to the input schema of ``merge_versions``."""
    batch_id = col("batch_id").cast("long")
    provenance = dict(
        zip(PROVENANCE_COLUMNS, (batch_id, batch_id, lit(1).cast("long")))
    )
    return writes.withColumns(provenance).drop("batch_id")


def merge_versions(versions: DataFrame, policy: MergePolicy = "any") -> DataFrame:
    """Merge the versions of each click into one row. The merge is associative, so it can be applied incrementally.

    Values come from the latest batch. With ``policy="any"``, ``is_bot`` is instead true if it was true in any batch,
    which is correct because additional clicks can only increase a window's count.
    """
    if policy not in ("any", "latest"):
        raise ValueError(f"Unknown merge policy: {policy!r}")
    value_cols = [
        name
        for name in versions.columns
        if name not in (*HISTORY_KEY, *PROVENANCE_COLUMNS)
    ]
    merged = versions.groupBy(*HISTORY_KEY).agg(
        max_by(struct(*value_cols), "last_batch_id").alias("_last"),
        bool_or("is_bot").alias("_ever_bot"),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
        F.sum("write_count").alias("write_count"),
    )
    latest = merged.withColumns({name: col("_last")[name] for name in value_cols})
    resolved = (
        latest.withColumn("is_bot", col("_ever_bot")) if policy == "any" else latest
    )
    return resolved.select(*versions.columns)


def merge_writes(writes: DataFrame, policy: MergePolicy = "any") -> DataFrame:
    """Deduplicate retried writes and merge the rest into one row per click."""
    return merge_versions(as_versions(writes.drop("written_at").distinct()), policy)


def find_verdict_flips(writes: DataFrame) -> DataFrame:
    """Return the clicks whose bot verdict was overwritten by a later human verdict, with counts of the changes.

    Rows are deduplicated first, so each click's window partition holds at most one row per batch.
    """
    previous_is_bot = lag("is_bot").over(
        Window.partitionBy(*HISTORY_KEY).orderBy("batch_id")
    )
    is_demotion = col("before") & ~col("is_bot")
    return (
        writes.select(*HISTORY_KEY, "batch_id", "is_bot")
        .distinct()
        .withColumn("before", previous_is_bot)
        .groupBy(*HISTORY_KEY)
        .agg(
            count_if(is_demotion).alias("demotions"),
            count_if(~col("before") & col("is_bot")).alias("promotions"),
            F.min(when(is_demotion, col("batch_id"))).alias("first_demoted_batch"),
            max_by("is_bot", "batch_id").alias("final_is_bot"),
        )
        .filter(col("demotions") > 0)
    )


def compute_verdict_corrections(
    history: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return the stored clicks whose recomputed ``is_bot`` differs from the original, kept as ``stored_is_bot``."""
    relabelled = detect_bots_windowed(
        history.withColumnRenamed("is_bot", "stored_is_bot"), rule
    )
    return relabelled.filter(col("stored_is_bot") != col("is_bot"))


def label_with_and_without_late(
    clicks: DataFrame, rule: WindowRule = WindowRule(), lateness_s: int = LATENESS_S
) -> DataFrame:
    """Add ``is_bot``, computed from all clicks, and ``was_bot``, computed from on-time clicks and null for the rest."""
    on_time = is_on_time("received_at", lateness_s)
    blocks = assign_time_blocks(
        count_clicks_per_second(clicks, count_if(on_time).alias("timely")),
        rule.before,
        rule.after,
    )
    seconds = drop_block_overlap(
        rule.with_verdict(rule.with_verdict(blocks), "was_bot", count="timely")
    )
    labelled = with_second_flags(clicks, seconds, ["was_bot", "is_bot"])
    return labelled.withColumn("was_bot", when(on_time, col("was_bot")))


def get_recent_clicks_for_registry(
    history: DataFrame, registry_writes: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the last ``limit`` stored clicks for each IP in the registry, up to its latest bot activity.

    Adds a 1-based ``recency_rank``. Spark applies the per-IP limit before the window's shuffle.
    """
    last_activity = registry_writes.groupBy("ip").agg(
        unix_seconds(F.max("last_bot_activity")).alias("_until")
    )
    recency_window = Window.partitionBy("ip").orderBy(
        desc("event_time"), desc("event_id")
    )
    weighted_ips = last_activity.join(
        history.groupBy("ip").agg(count("*").alias("weight")), "ip"
    )
    return (
        lookup_join(history, weighted_ips, ["ip"], screen_by=["ip"])
        .filter(col("event_time") <= col("_until"))
        .withColumn("recency_rank", row_number().over(recency_window))
        .filter(col("recency_rank") <= limit)
        .drop("_until")
    )


def sink_row_counts(history_writes: DataFrame, registry_writes: DataFrame) -> DataFrame:
    """Count, per batch, the rows written to each sink and the distinct clicks, bot clicks and IPs among them."""
    history_rows = history_writes.selectExpr(
        "batch_id", "true AS is_click", "event_id AS key", "is_bot"
    )
    registry_rows = registry_writes.selectExpr(
        "batch_id", "false AS is_click", "ip AS key", "false AS is_bot"
    )
    is_click = col("is_click")
    return (
        history_rows.union(registry_rows)
        .groupBy("batch_id", "is_click", "key")
        .agg(count("*").alias("rows"), bool_or("is_bot").alias("is_bot"))
        .groupBy("batch_id")
        .agg(
            F.sum(when(is_click, col("rows")).otherwise(0)).alias("history_rows"),
            count_if(is_click).alias("history_clicks"),
            count_if("is_bot").alias("history_bot_clicks"),
            F.sum(when(~is_click, col("rows")).otherwise(0)).alias("registry_rows"),
            count_if(~is_click).alias("registry_ips"),
        )
    )


def audit_store_consistency(
    history_writes: DataFrame, registry_writes: DataFrame, ttl_s: int = TTL_S
) -> DataFrame:
    """Return the batches and IPs whose registry entry is ``missing`` or ``behind`` their recent bot clicks."""
    expected = (
        filter_recent_bot_clicks(history_writes, col("written_at"), ttl_s)
        .groupBy("batch_id", "ip")
        .agg(F.max("event_time").alias("expected_time"))
    )
    actual = registry_writes.groupBy("batch_id", "ip").agg(
        unix_seconds(F.max("last_bot_activity")).alias("registry_time")
    )
    registry_time = col("registry_time")
    problem = when(registry_time.isNull(), "missing").when(
        registry_time < col("expected_time"), "behind"
    )
    compared = expected.join(actual, ["batch_id", "ip"], "left")
    return compared.withColumn("problem", problem).filter("problem IS NOT NULL")
