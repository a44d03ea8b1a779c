"""Skew-resistant running aggregates, as-of lookups and interval merging.

A plain running window processes all rows of a key in one task. Here each key is split into strides: fixed-width ranges
of its ordering column. Strides are scanned in parallel, and only one summary row per stride goes through the per-key
window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
)

from botsieve.functions.epoch import as_column, distance, floor_div

# Stride widths for ordering columns in seconds and for record or batch sequence numbers, respectively.
SECOND_STRIDE = 1 << 16
SEQUENCE_STRIDE = 1 << 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows, or the following rows if ``later`` is set. Excludes the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    later: bool = False


def total(value: Column | str) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum over the preceding rows, which is null if there are none."""
    return RunningAggregate(as_column(value), F.max, greatest)


def following_min(value: Column | str) -> RunningAggregate:
    """Build a running minimum over the following rows, which is null if there are none."""
    return RunningAggregate(as_column(value), F.min, least, later=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    stride: int = SECOND_STRIDE,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per named running aggregate, partitioned by ``keys`` and ordered by ``order_col``.

    The current row is excluded. ``order_col`` must be an integer column that is unique within a key, and neither it
    nor the keys may be null. ``df`` is read twice, for the stride summaries and for the strides themselves, so truncate
    its lineage first if it is expensive to compute.
    """

    def aggregate_over_window(
        agg: RunningAggregate,
        value: Column,
        partition_cols: Sequence[str],
        sort_col: str,
    ) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            desc(sort_col) if agg.later else asc(sort_col)
        )
        return agg.aggregate(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    strided_df = df.withColumn("_stride", floor_div(order_col, stride))
    stride_keys = [*keys, "_stride"]
    cross_stride_aggs = (
        strided_df.groupBy(*stride_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .select(
            *stride_keys,
            *(
                aggregate_over_window(agg, col(name), keys, "_stride").alias(name)
                for name, agg in aggs.items()
            ),
        )
    )
    running_cols = (
        agg.combine(
            aggregate_over_window(agg, agg.value, stride_keys, order_col), col(name)
        ).alias(name)
        for name, agg in aggs.items()
    )
    return strided_df.join(cross_stride_aggs, stride_keys).select(
        *df.columns, *running_cols
    )


def lookup_as_of(
    probes: DataFrame, facts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """For each distinct key and ``order_col`` value in ``probes``, find the latest row of ``facts`` at or before it.

    Returns the keys, ``order_col``, the probe count as ``weight``, and ``fact``: a struct of the matched row's non-key
    columns, or null if there is no match. Ties on ``order_col`` resolve to the greatest struct. The lookup costs one
    sort regardless of how many facts a key has.
    """
    fact_cols = [
        order_col,
        *(name for name in facts.columns if name not in (*keys, order_col)),
    ]
    probe_counts = probes.groupBy(*keys, order_col).agg(count("*").alias("weight"))
    deduped_facts = facts.groupBy(*keys, order_col).agg(
        F.max(struct(*fact_cols)).alias("_here")
    )
    joined_df = probe_counts.join(deduped_facts, [*keys, order_col], "full")
    return (
        with_running_aggregates(
            joined_df, keys, order_col, _earlier=preceding_max("_here")
        )
        .filter("weight IS NOT NULL")
        .select(*keys, order_col, "weight", coalesce("_here", "_earlier").alias("fact"))
    )


def with_merged_span_start(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    stride: int = SECOND_STRIDE,
) -> DataFrame:
    """Add ``chain_start``, the earliest start in each span's group of overlapping or touching spans.

    ``start_col`` must be unique within a key. Group the result by the keys and ``chain_start`` to merge the spans.
    """
    with_max_end = with_running_aggregates(
        spans, keys, start_col, stride, _reach=preceding_max(end_col)
    )
    with_group_starts = with_max_end.selectExpr(
        "*", f"if(_reach IS NULL OR {start_col} > _reach, {start_col}, NULL) AS _opens"
    )
    return with_running_aggregates(
        with_group_starts, keys, start_col, stride, _opened=preceding_max("_opens")
    ).select(*spans.columns, coalesce("_opens", "_opened").alias("chain_start"))


def merge_activity_spans(
    spans: DataFrame, max_gap_s: int, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each IP's activity spans that are separated by a gap of at most ``max_gap_s``.

    Takes and returns ``ip, first_time, last_time`` and the additive ``count_cols``. Spans that start within
    ``max_gap_s`` of each other always merge, so they are pre-aggregated. The window that merges the rest then
    processes at most one row per IP for every ``max_gap_s`` seconds.
    """
    merge_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    window_spec = Window.partitionBy("ip").orderBy("first_time")
    prior_max_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("ip", floor_div("first_time", max_gap_s + 1).alias("_bucket"))
        .agg(*merge_aggs)
        .withColumn("_reach", prior_max_end)
        .withColumn(
            "_chain",
            count_if(distance("first_time", "_reach") > max_gap_s).over(window_spec),
        )
        .groupBy("ip", "_chain")
        .agg(*merge_aggs)
        .drop("_chain")
    )
