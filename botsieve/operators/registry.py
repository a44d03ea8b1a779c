"""Bot registry entries, their TTL-based expiry, and audits of registry writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from botsieve.functions.epoch import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    ceil_epoch_seconds,
    floor_div,
    try_epoch_to_timestamp,
    add_seconds,
)
from botsieve.operators.joins import ROWS_PER_SALT, lookup_join, skew_join
from botsieve.operators.rules import WindowRule, label_seconds
from botsieve.operators.running import (
    SEQUENCE_STRIDE,
    preceding_max,
    lookup_as_of,
    with_running_aggregates,
)

TTL_S = 600


def filter_recent_bot_clicks(
    labeled_df: DataFrame, as_of: Column, ttl_s: int = TTL_S
) -> DataFrame:
    """Return the bot rows whose ``event_time`` plus the TTL is strictly after the ``as_of`` timestamp."""
    return labeled_df.filter(
        col("is_bot") & (col("event_time") > unix_seconds(as_of) - ttl_s)
    )


def get_last_bot_activity(bot_clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each IP's latest bot click timestamp as ``ip, last_bot_activity``, plus any extra aggregates."""
    return bot_clicks.groupBy("ip").agg(
        try_epoch_to_timestamp(F.max("event_time")).alias("last_bot_activity"),
        *extra_aggs,
    )


def active_bots(entries: DataFrame, as_of: Column) -> DataFrame:
    """Return the registry entries that are still active at ``as_of``. The ``expires_at`` bound is exclusive."""
    return entries.filter(col("expires_at") > as_of)


def rebuild_registry(
    clicks: DataFrame,
    as_of: Column,
    ttl_s: int = TTL_S,
    rule: WindowRule = WindowRule(),
) -> DataFrame:
    """Rebuild the entries active at ``as_of`` from clicks alone, including their ``recent_bot_clicks`` count.

    Clicks too old to share a window with a recent click cannot affect the result, so they are dropped by a filter
    that is pushed down to the scan.
    """
    lookback_clicks = clicks.filter(
        col("event_time") > unix_seconds(as_of) - ttl_s - rule.before
    )
    recent_bot_seconds = filter_recent_bot_clicks(
        label_seconds(lookback_clicks, rule), as_of, ttl_s
    )
    return get_last_bot_activity(
        recent_bot_seconds, F.sum("clicks").alias("recent_bot_clicks")
    ).select(
        "ip",
        "last_bot_activity",
        add_seconds("last_bot_activity", ttl_s).alias("expires_at"),
        "recent_bot_clicks",
    )


def audit_ttl_overrun(writes: DataFrame) -> DataFrame:
    """Return each IP's write count, maximum write lag, and number of writes that regressed ``last_bot_activity``."""
    writes = writes.distinct()
    write_lag_s = floor_div(
        unix_micros("written_at") - unix_micros("last_bot_activity"), MICROS_PER_SECOND
    )
    write_stats = writes.groupBy("ip", "batch_id", "last_bot_activity").agg(
        count("*").alias("writes"), F.max(write_lag_s).alias("overstay")
    )
    batches = write_stats.groupBy("ip", "batch_id").agg(
        F.max("last_bot_activity").alias("latest")
    )
    with_prior_max = with_running_aggregates(
        batches,
        ["ip"],
        "batch_id",
        SEQUENCE_STRIDE,
        latest_before=preceding_max("latest"),
    )
    is_backward = col("last_bot_activity") < col("latest_before")
    return (
        skew_join(write_stats, with_prior_max, ["ip", "batch_id"])
        .groupBy("ip")
        .agg(
            F.sum("writes").alias("write_count"),
            greatest(F.max("overstay"), lit(0)).alias("max_overstay_seconds"),
            F.sum(when(is_backward, col("writes")).otherwise(0)).alias(
                "backward_writes"
            ),
        )
    )


def count_entries_by_minute(
    writes: DataFrame, ttl_minutes: int = TTL_S // SECONDS_PER_MINUTE
) -> DataFrame:
    """Count the IPs listed at each minute boundary, given that entries expire ``ttl_minutes`` after their write."""
    first_minutes = writes.select(
        "ip",
        (-floor_div(-ceil_epoch_seconds("written_at"), SECONDS_PER_MINUTE)).alias(
            "first"
        ),
    ).distinct()
    age = col("age")
    return (
        first_minutes.withColumn("age", explode(sequence(lit(0), lit(ttl_minutes))))
        .groupBy(
            "ip", ((col("first") + age) * SECONDS_PER_MINUTE).alias("minute_start")
        )
        .agg(
            bool_or(age < ttl_minutes).alias("is_listed"),
            bool_or(age > 0).alias("was_listed"),
        )
        .filter("is_listed")
        .groupBy("minute_start")
        .agg(
            count("*").alias("listed_ips"),
            count_if(~col("was_listed")).alias("newly_listed"),
        )
    )


def clicks_while_listed(
    clicks: DataFrame, writes: DataFrame, ttl_s: int = TTL_S
) -> DataFrame:
    """Return the clicks received while their IP had an unexpired write, each joined to the latest such write.

    The matching write is either the last one before the click's second or one within that second, so the lookup is
    done per second.
    """
    arrivals = clicks.filter("ip IS NOT NULL").selectExpr(
        "*", "unix_seconds(received_at) AS second"
    )
    deduped_writes = (
        writes.groupBy("ip", "written_at")
        .agg(F.max("last_bot_activity").alias("last_bot_activity"))
        .selectExpr(
            "ip",
            "unix_seconds(written_at) AS second",
            "struct(written_at, last_bot_activity) AS write",
        )
    )
    prior_writes = lookup_as_of(
        arrivals,
        deduped_writes.selectExpr("ip", "second + 1 AS second", "write"),
        ["ip"],
        "second",
    )
    same_second_writes = deduped_writes.groupBy("ip", "second").agg(
        collect_list("write").alias("within")
    )
    candidates = (
        prior_writes.join(same_second_writes, ["ip", "second"], "left")
        .filter(
            f"within IS NOT NULL OR second < fact.second + {ttl_s} OR weight > {ROWS_PER_SALT}"
        )
        .selectExpr(
            "ip",
            "second",
            "weight",
            "array_append(coalesce(within, array()), fact.write) AS writes",
        )
    )
    return (
        lookup_join(arrivals, candidates, ["ip", "second"])
        .selectExpr(
            *clicks.columns,
            "array_max(filter(writes, write -> write.written_at <= received_at)) AS latest",
        )
        .filter(
            f"unix_micros(received_at) < unix_micros(latest.written_at) + {ttl_s * MICROS_PER_SECOND}"
        )
        .select(*clicks.columns, "latest.*")
    )
