"""Tests for the streaming jobs, driven one micro-batch at a time."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, timestamp_seconds

from botsieve.operators.rules import BurstRule, detect_bots_windowed
from botsieve.operators.timeline import count_clicks_per_second, drop_block_overlap
from botsieve.plans import ingest, streams, streams_sql
from botsieve.sources.logs import stream_click_lines, write_click_lines
from botsieve.sources.replay import Replay, run_replays
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.topics import FolderTopic, KafkaTopic
from botsieve.stores.history import ClickHistory
from botsieve.stores.registry import BotRegistry
from botsieve.streaming import enforcement
from botsieve.streaming.activity import HotWindowAlerts, ListingPeriods, Visits
from botsieve.streaming.counters import counters_to_blocks, aggregate_minute_counters
from botsieve.streaming.detector import read_reports, start_detector, start_labelling
from botsieve.streaming.enforcement import ListedClicks
from botsieve.streaming.feed import VerdictFeed
from botsieve.streaming.ingest import LandedClicks, publish_clicks
from botsieve.streaming.runtime import StreamSettings
from tests.support import (
    START_EPOCH_S,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    offsets,
    collect_rows,
    run_sql,
)

SETTINGS = StreamSettings(state_partitions=2)


def replay(df: DataFrame, arrival_col: str, folder, batch_ends: list[float]) -> Replay:
    return Replay(
        df,
        arrival_col,
        str(folder),
        [int((START_EPOCH_S + end) * 10**6) for end in batch_ends],
    )


def make_click_stream(spark, tmp_path, batches: dict[int, str]) -> Replay:
    """Build a click stream for one IP from a mapping of batch arrival time to event-time pattern."""
    rows = [
        (
            f"{arrival_s}-{index}",
            "click",
            "a",
            START_EPOCH_S + offset,
            "url",
            timestamp_at(arrival_s),
        )
        for arrival_s, pattern in batches.items()
        for index, offset in enumerate(offsets(pattern))
    ]
    return replay(
        make_df(spark, rows, SCHEMAS["click_events"]),
        "received_at",
        tmp_path / "clicks",
        list(batches),
    )


def observe_after_each_batch(source: Replay, query, take_snapshot) -> list:
    snapshots = []
    try:
        for slice_id in list(source.waiting):
            source.release(slice_id)
            query.processAllAvailable()
            snapshots.append(take_snapshot())
    finally:
        query.stop()
    return snapshots


def test_replay_assigns_every_row_to_a_slice_by_arrival_time(spark, tmp_path):
    df = make_df(
        spark,
        [(number, timestamp_at(number % 40 / 2)) for number in range(200)],
        "number INT, arrived TIMESTAMP",
    )
    source = replay(df.repartition(4), "arrived", tmp_path, list(range(19)))
    assert source.waiting == list(range(20))
    staged_df = spark.read.parquet(str(tmp_path / "waiting")).select("number", "slice")
    assert_same_rows(
        collect_rows(staged_df),
        [(number, min((number % 40 + 1) // 2, 19)) for number in range(200)],
    )


def test_detector_flags_bots_never_unflags_and_expires_registry_entries(
    spark, tmp_path
):
    def make_record(offset: int, arrival_s: int, event_offset: int) -> tuple:
        payload = json.dumps({"ip": "a", "event_time": START_EPOCH_S + event_offset})
        return (
            0,
            offset,
            timestamp_at(arrival_s),
            json.dumps({"payload": payload}).encode(),
        )

    records = [make_record(offset, 0, 0) for offset in range(19)] + [
        make_record(0, 0, 0),
        make_record(19, 0, 10**6),
    ]
    records += [
        make_record(20, 1, 600),
        make_record(21, 600, 5),
        make_record(22, 601, 12),
        make_record(23, 601, 0),
    ]
    records += [make_record(24, 3_000, 3_000), make_record(25, 3_001, 3_001)]
    records_df = make_df(spark, records, SCHEMAS["click_topic"])
    topic = replay(
        records_df, "appended_at", tmp_path / "topic", [0, 1, 600, 601, 3_000]
    )
    history = ClickHistory(spark, str(tmp_path / "history"), KafkaTopic.origin)
    registry = BotRegistry(spark, str(tmp_path / "registry"), ttl_s=900)
    checkpoint = str(tmp_path / "checkpoint")
    query = start_detector(
        topic.stream, history, registry, checkpoint, settings=SETTINGS
    )

    def get_store_counts() -> tuple[int, int, int]:
        return (
            history.read().count(),
            history.read().filter("is_bot").count(),
            registry.read().count(),
        )

    snapshots = observe_after_each_batch(topic, query, get_store_counts)
    assert snapshots == [
        (19, 0, 0),
        (20, 0, 0),
        (21, 20, 1),
        (22, 20, 1),
        (23, 20, 0),
        (24, 20, 0),
    ]
    assert [
        row[1:] for row in sorted(collect_rows(read_reports(spark, checkpoint)))
    ] == [
        (20, 1, 19, 0),
        (1, 0, 1, 0),
        (1, 0, 20, 1),
        (2, 1, 1, 0),
        (1, 0, 1, 0),
        (1, 0, 1, 0),
    ]
    assert query.lastProgress.stateOperators == []


def make_lagging_topic(spark, tmp_path) -> Replay:
    """Build a topic with two records, then 25 on-time clicks in one second from a partition lagging by 25 minutes."""

    def make_record(
        partition: int, offset: int, event_offset: int, ip: str, read_at: int
    ) -> tuple:
        payload = json.dumps({"ip": ip, "event_time": START_EPOCH_S + event_offset})
        return (
            partition,
            offset,
            timestamp_at(event_offset),
            json.dumps({"payload": payload}).encode(),
            timestamp_at(read_at),
        )

    records = [
        make_record(0, 0, 1_500, "other", 0),
        make_record(0, 1, 1_501, "other", 1),
    ]
    records += [
        make_record(1, offset, 0, "a", 2 + offset // 15) for offset in range(25)
    ] + [make_record(1, 0, 0, "a", 3)]
    records_df = make_df(spark, records, f"{SCHEMAS['click_topic']}, read_at TIMESTAMP")
    return replay(records_df, "read_at", tmp_path / "topic", [0, 1, 2])


@pytest.mark.parametrize("drop_redelivered", [True, False])
def test_detector_stores_and_labels_clicks_from_lagging_partition(
    spark, tmp_path, drop_redelivered
):
    topic = make_lagging_topic(spark, tmp_path)
    checkpoint = str(tmp_path / "checkpoint")
    history = ClickHistory(spark, str(tmp_path / "history"), KafkaTopic.origin)
    registry = BotRegistry(spark, str(tmp_path / "registry"))
    options = {"settings": SETTINGS, "drop_redelivered": drop_redelivered}
    run_replays(
        [topic],
        [
            start_detector(
                topic.stream.drop("read_at"), history, registry, checkpoint, **options
            )
        ],
    )
    assert_same_rows(
        collect_rows(history.read().select("ip", "is_bot")),
        [("other", False)] * 2 + [("a", True)] * 25,
    )
    reports = [row[1:] for row in sorted(collect_rows(read_reports(spark, checkpoint)))]
    assert reports == [(1, 0, 1, 0), (1, 0, 1, 0), (15, 0, 15, 0), (11, 0, 25, 0)]
    assert registry.read().isEmpty(), "the burst had expired by the latest arrival"


def test_lagging_partition_is_landed_exactly_once(spark, tmp_path):
    topic = make_lagging_topic(spark, tmp_path)
    landed = LandedClicks(spark, str(tmp_path / "clicks"), KafkaTopic.origin)
    run_replays(
        [topic],
        [
            landed.start(
                topic.stream.drop("read_at"), str(tmp_path / "checkpoint"), SETTINGS
            )
        ],
    )
    expected_offsets = [(0, 0), (0, 1), *((1, offset) for offset in range(25))]
    assert_same_rows(
        collect_rows(landed.read().select("partition_id", "record_offset")),
        expected_offsets,
    )


def make_lagging_click_stream(spark, tmp_path, *patterns: str) -> Replay:
    """Build a stream with one batch of on-time clicks per event-time pattern, read in the given order."""
    rows = [
        (
            f"{batch_id}-{index}",
            "click",
            "a",
            START_EPOCH_S + time,
            "url",
            timestamp_at(time),
            timestamp_at(batch_id),
        )
        for batch_id, pattern in enumerate(patterns)
        for index, time in enumerate(offsets(pattern))
    ]
    clicks_df = make_df(
        spark, rows, f"{SCHEMAS['click_events']}, read_at TIMESTAMP"
    ).repartition(3)
    return replay(
        clicks_df, "read_at", tmp_path / "clicks", list(range(len(patterns) - 1))
    )


def test_lagging_clicks_are_merged_with_evicted_counters(spark, tmp_path):
    clicks = make_lagging_click_stream(
        spark, tmp_path, "12@58", "1@3000", "1@3001", "8@61 19@3005", "3@61"
    )
    alerts = HotWindowAlerts(spark, str(tmp_path / "alerts"))
    query = alerts.start(clicks.stream, str(tmp_path / "checkpoint"), SETTINGS)
    run_replays([clicks], [query])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    counts = dict(
        collect_rows(
            alerts.read().selectExpr(f"window_start - {START_EPOCH_S}", "click_count")
        )
    )
    assert counts == dict.fromkeys(range(52, 59), 23) | dict.fromkeys(
        range(2_996, 3_001), 21
    ) | {3_001: 20}


def test_lagging_click_reopens_and_merges_closed_visits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("botsieve.stores.keyed.BATCHES_PER_SWEEP", 1)
    monkeypatch.setattr("botsieve.stores.table.BATCHES_PER_COMPACTION", 1)
    clicks = make_lagging_click_stream(
        spark, tmp_path, "19@0 1@3000 1@9000 1@20000", "1@1500", "1@9"
    )
    visits = Visits(spark, str(tmp_path / "visits"))
    query = visits.start(clicks.stream, str(tmp_path / "checkpoint"), SETTINGS)
    visit_exprs = (
        f"visit_start - {START_EPOCH_S}",
        f"visit_end - {START_EPOCH_S}",
        "click_count",
        "has_bot_click",
    )
    snapshots = observe_after_each_batch(
        clicks,
        query,
        lambda: sorted(collect_rows(visits.read().selectExpr(*visit_exprs)))[:-2],
    )
    assert snapshots == [
        [(0, 0, 19, False), (3_000, 3_000, 1, False)],
        [(0, 3_000, 21, False)],
        [(0, 3_000, 22, True)],
    ]


def test_lagging_batch_does_not_rewind_listing_clock(spark, tmp_path):
    clicks = make_lagging_click_stream(spark, tmp_path, "1@9000", "20@0")
    periods = ListingPeriods(spark, str(tmp_path / "periods"))
    run_replays(
        [clicks], [periods.start(clicks.stream, str(tmp_path / "checkpoint"), SETTINGS)]
    )
    assert collect_rows(periods.read()) == [
        ("a", START_EPOCH_S, START_EPOCH_S + 600, 20, False)
    ]


def test_counters_have_one_bin_per_active_second_and_are_exact_for_hot_key(spark):
    ids_df = spark.range(0, 300_000, 1, 24)
    clicks_df = ids_df.selectExpr(
        "if(id = 0, 'lone', 'flood') AS ip", "id * id % 211 AS event_time"
    )
    counters_df = aggregate_minute_counters(
        clicks_df.withColumn("datetime", timestamp_seconds("event_time")), 9, 9
    )
    assert dict(
        collect_rows(counters_df.groupBy("ip").agg(F.max(size("counters"))))
    ) == {"lone": 1, "flood": 78}
    counts_df = (
        drop_block_overlap(counters_to_blocks(counters_df))
        .groupBy("ip", "event_time")
        .agg(F.sum("clicks"))
    )
    assert_same_rows(
        collect_rows(counts_df), collect_rows(count_clicks_per_second(clicks_df))
    )


def test_backlog_mode_matches_batch_window_rule_labels(spark, tmp_path):
    times_by_ip = {
        "bot": offsets("12@0 8@9 1@19 25@90000"),
        "near": offsets("12@0 8@10"),
        "": offsets("20@3"),
    }
    clicks = [
        ("click", ip, START_EPOCH_S + offset, "url")
        for ip, seconds in times_by_ip.items()
        for offset in seconds
    ]
    archive_df = make_df(
        spark, clicks, "type STRING, ip STRING, event_time BIGINT, url STRING"
    )
    write_click_lines(archive_df.repartition(3), str(tmp_path / "log"))
    topic = FolderTopic(str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")
    history = ClickHistory(spark, str(tmp_path / "history"), topic.origin)
    registry = BotRegistry(spark, str(tmp_path / "registry"))
    publisher = publish_clicks(
        stream_click_lines(spark, str(tmp_path / "log"), 1),
        topic,
        str(tmp_path / "ingest"),
    )
    records_df = topic.subscribe(spark, checkpoint)
    run_replays(
        [],
        [
            publisher,
            start_detector(
                records_df,
                history,
                registry,
                checkpoint,
                settings=SETTINGS,
                backlog=True,
            ),
        ],
    )
    actual = collect_rows(history.read().select("ip", "event_time", "is_bot"))
    expected = collect_rows(
        detect_bots_windowed(archive_df).select("ip", "event_time", "is_bot")
    )
    assert_same_rows(actual, expected)
    assert {is_bot for *_, is_bot in actual} == {True, False}


def test_reconciliation_detects_batch_missing_from_history(spark, awkward, tmp_path):
    def count_missing_records() -> int:
        audit = ingest.reconcile_topic_with_history(
            spark, awkward, history=str(tmp_path / "history")
        ).first()
        return audit.records - audit.unusable - audit.untimely - audit.stored

    streams.stream_bot_detection(spark, awkward, output=str(tmp_path), slices=2)
    assert count_missing_records() == 0
    next((tmp_path / "history" / "commits").glob("1_*")).unlink()
    assert count_missing_records() > 0


def test_new_checkpoint_rejects_previously_written_stores(spark, tmp_path):
    history = ClickHistory(spark, str(tmp_path / "history"), KafkaTopic.origin)
    registry = BotRegistry(spark, str(tmp_path / "registry"))
    registry.upsert(
        make_df(spark, [], "ip STRING, last_bot_activity TIMESTAMP"),
        0,
        lit(timestamp_at(0)),
    )
    records_df = spark.readStream.schema(SCHEMAS["click_topic"]).parquet(str(tmp_path))
    with pytest.raises(ValueError, match="another stream"):
        start_detector(records_df, history, registry, str(tmp_path / "checkpoint"))


def test_late_click_starts_ban_that_relabels_stored_clicks(spark, tmp_path):
    clicks = make_click_stream(
        spark, tmp_path, {70: "18@49 1@59 1@64 1@65", 300: "1@50"}
    )
    history = ClickHistory(spark, str(tmp_path / "history"))
    query = start_labelling(
        clicks.stream, history, str(tmp_path / "checkpoint"), BurstRule(), SETTINGS
    )
    snapshots = observe_after_each_batch(
        clicks,
        query,
        lambda: sorted(
            collect_rows(history.read().filter("is_bot").select("event_time"))
        ),
    )
    assert snapshots == [[], [(START_EPOCH_S + 59,), (START_EPOCH_S + 64,)]]
    with pytest.raises(ValueError, match="sees 15 s back"):
        start_labelling(
            clicks.stream,
            history,
            str(tmp_path / "checkpoint"),
            BurstRule(ban_s=6),
            SETTINGS,
        )


def test_feed_retracts_verdict_only_in_later_round(spark, tmp_path):
    clicks = make_click_stream(
        spark, tmp_path, {10: "19@0 1@5", 20: "1@12", 60: "1@13"}
    )
    feed = VerdictFeed(spark, str(tmp_path / "feed"))
    run_replays(
        [clicks], [feed.start(clicks.stream, str(tmp_path / "checkpoint"), SETTINGS)]
    )
    verdicts_df = (
        feed.read()
        .filter(f"event_time = {START_EPOCH_S + 5}")
        .select("round_start", "is_bot")
    )
    assert sorted(collect_rows(verdicts_df)) == [
        (START_EPOCH_S, True),
        (START_EPOCH_S + 60, False),
    ]


def test_late_click_merges_two_visits(spark, tmp_path):
    clicks = make_click_stream(
        spark, tmp_path, {0: "1@0", 2_000: "1@2000", 2_300: "1@1800", 9_000: "1@9000"}
    )
    visits = Visits(spark, str(tmp_path / "visits"))
    query = visits.start(clicks.stream, str(tmp_path / "checkpoint"), SETTINGS)
    visit_exprs = (f"visit_start - {START_EPOCH_S}", f"visit_end - {START_EPOCH_S}")
    snapshots = observe_after_each_batch(
        clicks,
        query,
        lambda: sorted(collect_rows(visits.read().selectExpr(*visit_exprs))),
    )
    assert snapshots == [
        [(0, 0)],
        [(0, 0), (2_000, 2_000)],
        [(0, 2_000)],
        [(0, 2_000), (9_000, 9_000)],
    ]


def test_rejected_rows_advance_clock_and_close_listing(spark, tmp_path):
    clicks = make_click_stream(
        spark, tmp_path, {0: "20@0", 599: "1@-900", 600: "1@-900"}
    )
    periods = ListingPeriods(spark, str(tmp_path / "periods"))
    query = periods.start(clicks.stream, str(tmp_path / "checkpoint"), SETTINGS)
    snapshots = observe_after_each_batch(
        clicks, query, lambda: collect_rows(periods.read())
    )
    assert snapshots == [
        [("a", START_EPOCH_S, START_EPOCH_S + 600, 20, is_open)]
        for is_open in (True, True, False)
    ]


@pytest.mark.parametrize("clicks_first", [True, False])
def test_stream_join_tolerates_either_side_running_ahead(spark, tmp_path, clicks_first):
    clicks = make_click_stream(spark, tmp_path, {100: "1@0", 700: "1@0", 9_000: "1@0"})
    write_rows = [
        ("a", timestamp_at(activity_s), 1, timestamp_at(arrival_s))
        for activity_s, arrival_s in ((1, 50), (2, 100), (3, 100), (4, 9_001))
    ]
    writes = replay(
        make_df(spark, write_rows, SCHEMAS["registry_writes"]),
        "written_at",
        tmp_path / "writes",
        [50],
    )
    matches = ListedClicks(spark, str(tmp_path / "matches"))
    for source in (clicks, writes) if clicks_first else (writes, clicks):
        run_replays(
            [source],
            [
                matches.start(
                    clicks.stream, writes.stream, str(tmp_path / "checkpoint"), SETTINGS
                )
            ],
        )
    assert collect_rows(
        matches.read().selectExpr("event_id", "unix_seconds(last_bot_activity)")
    ) == [("100-0", START_EPOCH_S + 3)]


def test_idle_write_stream_adds_no_join_input_and_expired_rows_are_evicted(
    spark, tmp_path, monkeypatch
):
    clicks = make_click_stream(
        spark, tmp_path, dict.fromkeys(range(0, 8_000, 2_000), "3@0")
    )
    write_rows = [
        ("a", timestamp_at(0), 1, timestamp_at(arrival_s))
        for arrival_s in (0, 7_000, 7_001)
    ]
    writes = replay(
        make_df(spark, write_rows, SCHEMAS["registry_writes"]),
        "written_at",
        tmp_path / "writes",
        [0, 7_000],
    )
    matches = ListedClicks(spark, str(tmp_path / "matches"))
    input_counts = []
    original_lookup = enforcement.clicks_while_listed

    def counting_lookup(
        clicks_df: DataFrame, writes_df: DataFrame, ttl_s: int
    ) -> DataFrame:
        input_counts.append(clicks_df.count() + writes_df.count())
        return original_lookup(clicks_df, writes_df, ttl_s)

    monkeypatch.setattr(enforcement, "clicks_while_listed", counting_lookup)
    query = matches.start(
        clicks.stream, writes.stream, str(tmp_path / "checkpoint"), SETTINGS
    )
    writes.release(0)
    query.processAllAvailable()
    for slice_id in list(clicks.waiting):
        clicks.release(slice_id)
        query.processAllAvailable()
    run_replays([writes], [query])
    assert input_counts[:5] == [1, 4, 3, 3, 3]
    assert (matches.read().count(), matches.clicks.read().count()) == (3, 3)


def test_rows_buffered_before_restart_are_evicted(spark, tmp_path):
    clicks = make_click_stream(
        spark, tmp_path, {100: "3@0", 7_000: "1@0", 7_010: "1@0"}
    )
    write_rows = [
        ("a", timestamp_at(0), 1, timestamp_at(arrival_s))
        for arrival_s in (0, 7_000, 7_010)
    ]
    writes = replay(
        make_df(spark, write_rows, SCHEMAS["registry_writes"]),
        "written_at",
        tmp_path / "writes",
        [0, 7_000],
    )
    for slice_id in range(3):
        matches = ListedClicks(spark, str(tmp_path / "matches"))
        clicks.release(slice_id)
        writes.release(slice_id)
        run_replays(
            [],
            [
                matches.start(
                    clicks.stream, writes.stream, str(tmp_path / "checkpoint"), SETTINGS
                )
            ],
        )
    assert [
        table.read().count() for table in (matches, matches.clicks, matches.writes)
    ] == [5, 2, 2]


@pytest.mark.parametrize("lagging", ["click", "write"])
def test_lagging_row_joins_evicted_match_from_archive(spark, tmp_path, lagging):
    click_rows = [
        (str(arrival_s), "click", "a", START_EPOCH_S, "url", timestamp_at(arrival_s))
        for arrival_s in (100, 7_000, 7_010)
    ]
    write_rows = [
        ("a", timestamp_at(arrival_s), 1, timestamp_at(arrival_s))
        for arrival_s in (50, 7_000, 7_010)
    ]
    archive_dfs = make_df(spark, click_rows, SCHEMAS["click_events"]), make_df(
        spark, write_rows, SCHEMAS["registry_writes"]
    )
    clicks = replay(archive_dfs[0], "received_at", tmp_path / "clicks", [100, 7_000])
    writes = replay(archive_dfs[1], "written_at", tmp_path / "writes", [100, 7_000])
    lagging_source, on_time_source = (
        (clicks, writes) if lagging == "click" else (writes, clicks)
    )

    def resume_query(archive=None) -> list[tuple]:
        matches = ListedClicks(spark, str(tmp_path / "matches"), archive=archive)
        run_replays(
            [],
            [
                matches.start(
                    clicks.stream, writes.stream, str(tmp_path / "checkpoint"), SETTINGS
                )
            ],
        )
        return sorted(
            collect_rows(
                matches.read().selectExpr(
                    "event_id", f"unix_seconds(written_at) - {START_EPOCH_S}"
                )
            )
        )

    on_time_source.release(0)
    for slice_id in (1, 2):
        clicks.release(slice_id)
        writes.release(slice_id)
        matched_rows = resume_query()
    assert matched_rows == [("7000", 7_000), ("7010", 7_010)]
    lagging_source.release(0)
    with pytest.raises(StreamingQueryException, match="resume with an archive"):
        resume_query()
    assert resume_query(lambda session: archive_dfs) == [("100", 50), *matched_rows]


def test_restart_reprocesses_interrupted_batch_and_stores_it_once(
    spark, awkward, tmp_path, caplog
):
    with caplog.at_level("INFO", logger="botsieve"):
        summary_df = streams.stream_detection_restart(
            spark, awkward, output=str(tmp_path)
        )
    assert "Stopped after the history took batch 1" in caplog.text
    assert_matches_sql(summary_df, streams_sql.STREAM_DETECTION_RESTART, awkward)
    for store in ("history", "registry"):
        assert sorted(
            int(folder.name.split("-")[0])
            for folder in (tmp_path / store / "data").iterdir()
        ) == [0, 1, 2]


def test_job_restarts_after_partial_write_of_first_offset_log_entry(
    spark, awkward, tmp_path
):
    (tmp_path / "checkpoint" / "offsets").mkdir(parents=True)
    (tmp_path / "checkpoint" / "offsets" / ".0.half-written.tmp").touch()
    landed_df = streams.land_topic_clicks(spark, awkward, output=str(tmp_path))
    assert_matches_sql(landed_df, streams_sql.LAND_TOPIC_CLICKS, awkward)


def test_ingest_publishes_each_line_once_across_runs(spark, awkward, tmp_path):
    for _ in range(2):
        published = collect_rows(
            streams.log_to_topic_ingest(spark, awkward, output=str(tmp_path))
        )
    assert all(
        json.loads(value)["payload"] == payload for _, value, payload in published
    )
    lines = collect_rows(run_sql("SELECT line_id, line FROM click_log", awkward))
    assert_same_rows([(line_id, payload) for line_id, _, payload in published], lines)
