"""Tests that the rows scanned by a small micro-batch do not grow with traffic from other IPs."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from botsieve.operators import joins
from botsieve.sources.replay import run_replays
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.topics import KafkaTopic
from botsieve.stores import keyed, lookup
from botsieve.stores.history import ClickHistory
from botsieve.stores.keyed import SpanTable
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.registry import BotRegistry
from botsieve.stores.table import ROWS_PER_PAGE, BatchTable
from botsieve.streaming.detector import start_detector
from botsieve.streaming.feed import VerdictFeed
from tests.support import (
    START_EPOCH_S,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    count_scanned_rows,
    make_df,
    collect_rows,
)
from tests.test_jobs_against_sql import JOBS, STREAM_SQL
from tests.test_streaming import SETTINGS, replay

BULK_IP_COUNT = 40_000
# Click IDs per batch for a single IP. Its 20th click, in the fourth batch, relabels the previous 19 as bot clicks.
INCREMENTAL_BATCHES = [[0], range(1, 10), range(10, 19), [19], [20]]


def make_bulk_clicks() -> list[tuple[int, str, int]]:
    """Return ``(click_id, ip, batch_id)`` rows: many IPs in the first batch, and one mid-range IP in every batch."""
    bulk_clicks = [(100 + i, f"address {i:05d}", 0) for i in range(BULK_IP_COUNT)]
    return bulk_clicks + [
        (click_id, "address 20000b", batch_id)
        for batch_id, click_ids in enumerate(INCREMENTAL_BATCHES)
        for click_id in click_ids
    ]


@pytest.fixture
def lookups(monkeypatch) -> list[tuple[bool, int, int]]:
    """Record ``(is_click_lookup, rows_scanned, rows_returned)`` for each store lookup."""
    metrics, original_select = [], LookupKeys.select

    def select_with_metrics(self, stored_df):
        matched_df = original_select(self, stored_df)
        metrics.append(
            (
                "event_id" in stored_df.columns,
                count_scanned_rows(matched_df),
                matched_df.count(),
            )
        )
        return matched_df

    monkeypatch.setattr(LookupKeys, "select", select_with_metrics)
    return metrics


def test_detector_reads_stored_clicks_only_to_relabel_and_deduplicate(
    spark, tmp_path, lookups
):
    def make_record(offset: int, ip: str, batch_id: int) -> tuple:
        return (
            0,
            offset,
            timestamp_at(batch_id),
            json.dumps(
                {"payload": json.dumps({"ip": ip, "event_time": START_EPOCH_S})}
            ).encode(),
        )

    records = [
        (*make_record(*click), timestamp_at(click[2])) for click in make_bulk_clicks()
    ]
    records_df = make_df(
        spark,
        [*records, (*records[-5][:4], timestamp_at(9))],
        f"{SCHEMAS['click_topic']}, read_at TIMESTAMP",
    )
    topic = replay(
        records_df, "read_at", tmp_path / "topic", list(range(len(INCREMENTAL_BATCHES)))
    )
    history = ClickHistory(spark, str(tmp_path / "history"), KafkaTopic.origin)
    registry = BotRegistry(spark, str(tmp_path / "registry"))
    checkpoint = str(tmp_path / "checkpoint")
    run_replays(
        [topic],
        [
            start_detector(
                topic.stream.drop("read_at"),
                history,
                registry,
                checkpoint,
                settings=SETTINGS,
            )
        ],
    )

    assert dict(collect_rows(history.read().groupBy("is_bot").count())) == {
        True: 21,
        False: BULK_IP_COUNT,
    }
    assert [
        rows_returned
        for is_click_lookup, _, rows_returned in lookups
        if not is_click_lookup
    ] == [1, 2, 3, 4, 5, 0]
    assert [
        rows_returned
        for is_click_lookup, _, rows_returned in lookups
        if is_click_lookup
    ] == [19, 40]
    assert max(rows_scanned for _, rows_scanned, _ in lookups) < 3 * ROWS_PER_PAGE


def test_feed_looks_up_only_ips_in_current_batch(spark, tmp_path, lookups):
    rows = [
        (str(click_id), "click", ip, START_EPOCH_S, "url", timestamp_at(60 * batch_id))
        for click_id, ip, batch_id in make_bulk_clicks()
    ]
    source = replay(
        make_df(spark, rows, SCHEMAS["click_events"]).coalesce(1),
        "received_at",
        tmp_path / "in",
        [0, 120],
    )
    feed = VerdictFeed(spark, str(tmp_path / "feed"))
    run_replays(
        [source], [feed.start(source.stream, str(tmp_path / "checkpoint"), SETTINGS)]
    )
    assert feed.read().count() == BULK_IP_COUNT + 1 + 10 + 19 + 20 + 21
    assert [rows_returned for *_, rows_returned in lookups] == [0, 1, 19]
    assert max(rows_scanned for _, rows_scanned, _ in lookups) < 2 * ROWS_PER_PAGE


def extend(
    spark, span_table: SpanTable, clicks: list[tuple[str, int]], batch_id: int
) -> None:
    """Add ``(ip, time)`` pairs to the span table as one batch. Clicks with even timestamps count as bot clicks."""
    schema = "ip STRING, first_time BIGINT, last_time BIGINT, click_count BIGINT, bot_clicks BIGINT"
    partial_spans_df = make_df(
        spark, [(ip, time, time, 1, 1 - time % 2) for ip, time in clicks], schema
    )
    times = [time for _, time in clicks]
    span_table.extend(partial_spans_df, min(times), batch_id, max(times), open_s=10)


def sessionize_clicks(clicks: list[tuple[str, int]], max_gap_s: int) -> list[tuple]:
    spans = []
    for ip, time in sorted(clicks):
        is_same_session = (
            spans and spans[-1][0] == ip and time - spans[-1][2] <= max_gap_s
        )
        _, first_time, _, click_count, bot_count = (
            spans.pop() if is_same_session else (ip, time, time, 0, 0)
        )
        spans.append((ip, first_time, time, click_count + 1, bot_count + 1 - time % 2))
    return spans


def test_batch_does_not_scan_or_rewrite_open_spans_of_other_ips(
    spark, tmp_path, lookups
):
    span_table = SpanTable(spark, str(tmp_path), max_gap_s=30)
    extend(
        spark,
        span_table,
        [
            (ip, START_EPOCH_S)
            for _, ip, batch_id in make_bulk_clicks()
            if batch_id == 0
        ],
        0,
    )
    extend(spark, span_table, [("address 20000b", START_EPOCH_S + 1)], 1)
    [(_, rows_scanned, rows_returned)], [batch_path] = lookups, tmp_path.glob(
        "open/data/0000000001-*"
    )
    assert rows_returned == 1 and rows_scanned < 2 * ROWS_PER_PAGE
    assert_same_rows(
        collect_rows(
            spark.read.parquet(str(batch_path)).select("click_count").dropna()
        ),
        [(-1,), (2,)],
    )
    assert dict(collect_rows(span_table.read().groupBy("click_count").count())) == {
        1: BULK_IP_COUNT,
        2: 1,
    }


def test_spans_match_reference_sessionization_with_compaction_late_data_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BATCHES_PER_SWEEP", 2)
    span_table = SpanTable(spark, str(tmp_path), max_gap_s=5)
    rng = random.Random(0)
    clicks = []
    for batch_id, (start_s, end_s) in enumerate(
        [(0, 60), (50, 120), (0, 130), (0, 40), (0, 200)]
    ):
        batch = [
            (
                f"address {rng.randrange(12)}",
                START_EPOCH_S + rng.randrange(start_s, end_s),
            )
            for _ in range(100)
        ]
        clicks += batch
        for _ in range(2 if batch_id in (2, 3) else 1):
            extend(spark, span_table, batch, batch_id)
        assert_same_rows(
            collect_rows(SpanTable(spark, str(tmp_path), max_gap_s=5).read()),
            sessionize_clicks(clicks, 5),
        )
    assert not list(tmp_path.glob("open/data/0000000000-*"))


def test_lookup_prefilters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    table = BatchTable(
        spark, str(tmp_path), "ip STRING, event_time BIGINT", "event_time"
    )
    table.append(
        spark.range(5_000).selectExpr(
            "string(id) AS ip", "(id - 2500) * id * id AS event_time"
        ),
        0,
    )
    lookup_keys = LookupKeys.around(table.read().filter(col("ip") % 10 == 0))
    matched_df = lookup_keys.select(table.read(spans=lookup_keys.spans))
    assert sorted(int(row.ip) for row in matched_df.collect()) == list(
        range(0, 5_000, 10)
    )
    assert lookup_keys.addresses is None and len(lookup_keys.spans) < 64
    assert re.search(
        r"BroadcastHashJoin \[_slot",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("name", ["stream_bot_detection", "stream_verdict_updates"])
def test_stream_job_matches_sql_without_key_pushdown_or_broadcast(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_NAMED_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    assert_matches_sql(JOBS[name](spark, awkward), STREAM_SQL[name], awkward)
