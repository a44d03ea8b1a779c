"""Tests for the operators that mitigate data skew and for the physical plans they produce."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from botsieve.operators import joins, registry, rules, similarity, windows
from botsieve.operators.running import (
    preceding_max,
    following_min,
    with_running_aggregates,
    total,
)
from botsieve.session import session_options
from botsieve.sources.tables import latest_arrival, read_clicks
from tests.support import assert_same_rows, make_clicks_df, make_df, collect_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def a_third_identical(spark):
    """Return 90,000 skewed rows: a third with key 0, a third with a null key and a third with unique keys."""
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("stride", [1, 7, 16, 2**62])
def test_running_aggregates_are_independent_of_stride(spark, stride):
    rng = random.Random(2)
    rows, expected = [], []
    for key in "ab":
        positions = sorted({-(2**63), 2**63 - 1, *rng.sample(range(-60, 60), 70)})
        values = [rng.randrange(100) for _ in positions]
        rows += [(key, *point) for point in zip(positions, values)]
        prefix_aggs = zip(
            accumulate(values, initial=0), [None, *accumulate(values, max)]
        )
        suffix_mins = [
            min(values[index + 1 :], default=None) for index in range(len(values))
        ]
        expected += [
            (key, p, v, *aggs, suffix_min)
            for p, v, aggs, suffix_min in zip(
                positions, values, prefix_aggs, suffix_mins
            )
        ]
    points_df = make_df(spark, rows, "key STRING, position BIGINT, value BIGINT")
    aggregates = {
        "so_far": total("value"),
        "best": preceding_max("value"),
        "least_left": following_min("value"),
    }
    assert_same_rows(
        collect_rows(
            with_running_aggregates(
                points_df, ["key"], "position", stride, **aggregates
            )
        ),
        expected,
    )


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, a_third_identical, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2_000)
    lookup_df = (
        a_third_identical.dropna()
        .groupBy("key")
        .agg(F.count("*").alias("weight"), lit(True).alias("found"))
    )
    with session_options(spark, FORCE_SHUFFLE_CONF):
        joined_df = joins.lookup_join(a_third_identical, lookup_df, ["key"], "left")
        partition_stats = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*").alias("rows"), F.count("found").alias("found")
        )
        partition_stats = partition_stats.collect()
    assert (
        sum(stats.rows for stats in partition_stats),
        sum(stats.found for stats in partition_stats),
    ) == (90_000, 60_000)
    assert max(stats.rows for stats in partition_stats) < 25_000


@pytest.mark.parametrize(
    "bits, most_passing", [(joins.SCREEN_BITS, 1_010), (128, 20_000)]
)
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, bits, most_passing
):
    monkeypatch.setattr(joins, "SCREEN_BITS", bits)
    candidates_df, unmatched_df = joins.split_by_bitmap_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
    )
    candidate_rows = collect_rows(candidates_df)
    unmatched_rows = collect_rows(unmatched_df)
    assert_same_rows(candidate_rows + unmatched_rows, [(key,) for key in range(20_000)])
    assert (
        all(key % 20 for key, in unmatched_rows) and len(candidate_rows) <= most_passing
    )


def test_clicks_from_unflagged_ips_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    clicks_df = spark.range(0, 3_000, 1, 5).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'bot' WHEN 1 THEN string(id) END AS ip",
        "id div 100 AS event_time",
    )
    with session_options(spark, FORCE_SHUFFLE_CONF):
        labelled_df = rules.detect_bots_windowed(clicks_df).select(
            "id", "is_bot", spark_partition_id()
        )
        rows = collect_rows(labelled_df)
    assert_same_rows(
        [row[:2] for row in rows],
        [(row_id, row_id % 3 != 1) for row_id in range(3_000)],
    )
    assert (
        len(
            {
                (row_id // 600, partition_id)
                for row_id, is_bot, partition_id in rows
                if not is_bot
            }
        )
        == 5
    )


def test_broadcast_decision_uses_measured_size(spark, monkeypatch):
    lookup_df = spark.range(10).selectExpr(
        "id AS key", "1 AS weight", "repeat('x', 1000) AS text"
    )
    assert joins.fits_broadcast(lookup_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5_000)
    assert joins.fits_broadcast(lookup_df.drop("text")) and not joins.fits_broadcast(
        lookup_df
    )


def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    options = {
        **FORCE_SHUFFLE_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_options(spark, options):
        joined_df = joins.skew_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        result_df = (
            joined_df.groupBy("key")
            .agg(F.max("text"), F.max("count"))
            .filter("`max(count)` > 1")
        )
        assert [row.key for row in result_df.collect()] == [0]
    assert "skew=true" in get_executed_plan(result_df)


def test_pairs_of_ips_with_identical_targets_are_spread_across_partitions(spark):
    targets_df = spark.range(10_000).selectExpr(
        "string(id div 5) AS ip", "binary(string(id % 5)) AS target"
    )
    partition_counts_df = (
        similarity.find_similar_target_pairs(targets_df)
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in collect_rows(partition_counts_df)]
    assert sum(counts) == 2_000 * 1_999 // 2 and max(counts) < sum(counts) / 3
    members_df, set_pairs_df = similarity.find_similar_target_sets(targets_df)
    assert (members_df.count(), set_pairs_df.count()) == (2_000, 1)


def test_oversized_peak_window_is_split_into_ordered_parts(spark):
    clicks_df = make_clicks_df(
        spark, {"flood": [5] * 900 + [6] * 100, "small": [1] * 20}
    )
    parts_df = (
        windows.split_peak_windows(clicks_df, clicks_per_part=100)
        .filter("ip = 'flood'")
        .select("part", "event_ids")
    )
    ids_per_part = [
        event_ids.split(",") for _, event_ids in sorted(collect_rows(parts_df))
    ]
    assert max(map(len, ids_per_part)) < 200 and sum(ids_per_part, []) == [
        f"{i:06d}" for i in range(1_000)
    ]


def test_window_counts_prune_columns_and_explode_after_last_shuffle(spark, awkward):
    plan = get_executed_plan(windows.window_click_counts(read_clicks(spark, awkward)))
    assert "ReadSchema: struct<ip:string,event_time:bigint>" in plan
    assert plan.count("Exchange") == 2
    assert re.search(r"Generate explode\(array\(.*Exchange.*Exchange", plan, re.DOTALL)


def test_registry_rebuild_pushes_down_event_time_filter(spark, awkward):
    as_of = latest_arrival(spark, awkward, "click_events")
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(event_time," in get_executed_plan(
            registry.rebuild_registry(read_clicks(spark, awkward), as_of)
        )
