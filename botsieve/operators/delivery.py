"""Delivery audits for the click stream: missing offsets and late-arriving clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

from botsieve.functions.epoch import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    distance,
    floor_div,
    floor_to_multiple,
)
from botsieve.operators.decoding import LATENESS_S, is_on_time
from botsieve.operators.joins import lookup_join
from botsieve.operators.rules import WindowRule
from botsieve.operators.running import (
    SEQUENCE_STRIDE,
    preceding_max,
    with_running_aggregates,
    total,
)
from botsieve.session import materialize

RECORD_KEY = ("partition_id", "record_offset")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered records. Duplicates are exact, and comparing whole rows lets Spark use hash aggregation."""
    return records.distinct()


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the append time of the first record after each gap."""
    offsets = (
        records.filter("record_offset >= 0")
        .groupBy(*RECORD_KEY)
        .agg(F.min("appended_at").alias("resumed_at"))
    )
    first_missing = coalesce(col("previous") + 1, lit(0))
    return (
        with_running_aggregates(
            offsets,
            ["partition_id"],
            "record_offset",
            SEQUENCE_STRIDE,
            previous=preceding_max("record_offset"),
        )
        .filter(first_missing < col("record_offset"))
        .select(
            "partition_id",
            first_missing.alias("first_missing"),
            (col("record_offset") - 1).alias("last_missing"),
            (col("record_offset") - first_missing).alias("missing_count"),
            "resumed_at",
        )
    )


def reconcile_counts(
    decoded: DataFrame, history: DataFrame, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Return one row that reconciles a topic's end offsets with the number of clicks in the history.

    ``decoded`` must be deduplicated. ``missing`` covers unusable, late and future-dated records and any offset gaps.
    """
    is_unusable = col("ip").isNull() | col("event_time").isNull()
    partition_counts = decoded.groupBy("partition_id").agg(
        (F.max("record_offset") + 1).alias("ingested"),
        count("*").alias("records"),
        count_if(is_unusable).alias("unusable"),
        count_if(~is_unusable & ~is_on_time("appended_at", lateness_s)).alias(
            "untimely"
        ),
    )
    stored_count = history.agg(count("*").alias("stored"))
    counts = partition_counts.drop("partition_id").unionByName(
        stored_count, allowMissingColumns=True
    )
    totals = counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
    )
    return totals.withColumn("missing", col("ingested") - col("stored"))


def arrival_delay_by_hour(events: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Compute exact percentiles of the delay in seconds from event time to arrival, per hour of arrival.

    They are derived from a histogram of delays, which is far smaller than the input and allows map-side aggregation.
    """
    arrival_s = unix_seconds("received_at")
    histogram = (
        events.filter(col("event_time").isNotNull())
        .groupBy(
            floor_to_multiple(arrival_s, SECONDS_PER_HOUR).alias("hour_start"),
            distance(arrival_s, "event_time").alias("delay"),
        )
        .agg(count("*").alias("clicks"))
    )
    hourly_counts = histogram.groupBy("hour_start").agg(
        F.sum("clicks").alias("click_count")
    )
    delay = col("delay")

    def percentile(percent: int) -> Column:
        rank = floor_div(col("click_count") * percent + 99, 100)
        return F.max(when(col("earlier") < rank, delay))

    return (
        with_running_aggregates(
            histogram, ["hour_start"], "delay", earlier=total("clicks")
        )
        .join(hourly_counts, "hour_start")
        .groupBy("hour_start", "click_count")
        .agg(
            F.min(delay).alias("min_delay"),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
            F.sum(when(delay > lateness_s, col("clicks")).otherwise(0)).alias(
                "late_clicks"
            ),
            F.sum(when(delay < -lateness_s, col("clicks")).otherwise(0)).alias(
                "future_clicks"
            ),
        )
    )


def with_prior_max_time(
    df: DataFrame, arrival_micros: Column, event_time: Column
) -> DataFrame:
    """Add ``newest``: the maximum ``event_time`` among rows that arrived strictly earlier; null if there are none."""
    arrivals = df.withColumns(
        {
            "_micros": arrival_micros,
            "_second": floor_div(arrival_micros, MICROS_PER_SECOND),
        }
    )
    # Only an event time's first arrival can raise the running maximum, and only if no later event time preceded it.
    first_arrivals = arrivals.groupBy("_second", event_time.alias("time")).agg(
        F.min("_micros").alias("micros"), count("*").alias("rows")
    )
    later_times_window = (
        Window.partitionBy("_second")
        .orderBy(desc("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_max = coalesce(
        col("micros") < F.min("micros").over(later_times_window), lit(True)
    )
    seconds = materialize(
        first_arrivals.withColumn("step", when(is_new_max, struct("micros", "time")))
        .groupBy("_second")
        .agg(
            collect_list("step").alias("_steps"),
            F.max("time").alias("top"),
            F.sum("rows").alias("weight"),
        )
    )
    # With no partition key, all strides share one window partition, but each is one row per ~18 hours of arrivals.
    timeline = with_running_aggregates(
        seconds, [], "_second", _top_before=preceding_max("top")
    ).drop("top")
    earlier_maxima = F.filter("_steps", lambda step: step["micros"] < col("_micros"))
    prior_max = greatest("_top_before", array_max(earlier_maxima["time"]))
    return lookup_join(arrivals, timeline, ["_second"]).select(
        *df.columns, prior_max.alias("newest")
    )


def find_watermark_drops(
    clicks: DataFrame, lateness_s: int = LATENESS_S, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return the clicks that a standard watermark would drop from some or all of their windows.

    Adds ``cutoff``, which is ``lateness_s`` behind the maximum event time previously received from any IP, and the
    number of the click's ``open_windows``. A single future-dated click can cause many on-time clicks to be dropped,
    which is why the streaming jobs validate each click against its own arrival time instead.
    """
    open_windows = greatest(
        rule.window_s - distance("cutoff", "event_time"), lit(0)
    ).cast("int")
    return (
        with_prior_max_time(clicks, unix_micros("received_at"), col("event_time"))
        .withColumn("cutoff", try_subtract("newest", lit(lateness_s)))
        .filter(col("event_time") < col("cutoff"))
        .select(*clicks.columns, "cutoff", open_windows.alias("open_windows"))
    )
