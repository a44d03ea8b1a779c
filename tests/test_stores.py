"""Tests for the Parquet stores under retried, failed and incremental writes."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from botsieve.operators.history import PROVENANCE_COLUMNS, compute_verdict_corrections
from botsieve.plans import stores, stores_sql, streams, streams_sql
from botsieve.plans.detection_sql import WINDOWED_BOT_DETECTION
from botsieve.stores.files import Folder
from botsieve.stores.history import HISTORY_SCHEMA, ClickHistory
from botsieve.stores.registry import BotRegistry
from botsieve.stores.table import SEALED_AFTER_S, BatchTable, unchanged
from tests.support import (
    START_EPOCH_S,
    assert_matches_sql,
    timestamp_at,
    make_df,
    collect_rows,
)

BOTS_SCHEMA = "ip STRING, last_bot_activity TIMESTAMP"


def make_time_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "time BIGINT")


def entries(registry: BotRegistry) -> dict[str, tuple[int, int]]:
    return {
        ip: (activity_us // 10**6 - START_EPOCH_S, expiry_us // 10**6 - START_EPOCH_S)
        for ip, activity_us, expiry_us, _ in collect_rows(registry.read())
    }


def test_append_is_idempotent_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), "time BIGINT", "time")
    assert (
        table.append(make_time_df(spark, 1, 2), 0)
        == table.append(make_time_df(spark, 7, 8, 9), 0)
        == 2
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "touch", lambda *_: 1 / 0)
        table.append(make_time_df(spark, 666), 5)

    reopened = BatchTable(spark, str(tmp_path), "time BIGINT", "time")
    assert sorted(collect_rows(reopened.read())) == [(1,), (2,)]
    reopened.append(make_time_df(spark, 3, 30), 5)
    assert sorted(collect_rows(reopened.read(before=5))) == [(1,), (2,)]
    recent_df = reopened.read(since=10)
    assert (
        collect_rows(recent_df) == [(30,)]
        and len({Path(file).parent for file in recent_df.inputFiles()}) == 1
    )
    assert [Path(path).parent.name for path in reopened.obsolete_paths()] == ["data"]
    with pytest.raises(ValueError, match="older"):
        reopened.append(make_time_df(spark, 4), 4)


def test_writer_expires_only_snapshots_from_its_own_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("botsieve.stores.table.RETAINED_SNAPSHOTS", 2)
    BatchTable(spark, str(tmp_path), "time BIGINT").replace(make_time_df(spark, 0), 0)
    table = BatchTable(spark, str(tmp_path), "time BIGINT")
    for batch_id in range(1, 5):
        table.replace(make_time_df(spark, batch_id), batch_id)
    assert sorted(
        int(folder.name.split("-")[0]) for folder in (tmp_path / "data").iterdir()
    ) == [0, 3, 4]
    reopened = BatchTable(spark, str(tmp_path), "time BIGINT")
    assert (collect_rows(reopened.read()), collect_rows(reopened.read(before=4))) == (
        [(4,)],
        [(3,)],
    )
    obsolete = [Path(path) for path in reopened.obsolete_paths()]
    assert [path.parent.name for path in obsolete] == ["commits", "data"]

    obsolete[0].unlink()
    shutil.rmtree(obsolete[1])
    vacuumed = BatchTable(spark, str(tmp_path), "time BIGINT")
    assert (
        collect_rows(vacuumed.read()),
        collect_rows(vacuumed.read(before=4)),
        vacuumed.obsolete_paths(),
    ) == ([(4,)], [(3,)], [])


def test_long_run_compacts_each_sealed_hour_once_and_bounds_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("botsieve.stores.table.BATCHES_PER_COMPACTION", 2)
    table, times, compacted_dirs = (
        BatchTable(spark, str(tmp_path), "time BIGINT", "time", unchanged),
        [],
        set(),
    )
    for batch_id in range(19):
        max_time = 1_000 + 900 * batch_id
        batch = [max_time - 950, max_time, *[5] * (batch_id == 12)]
        table.append(make_time_df(spark, *batch), batch_id)
        times += batch
        compacted_dirs |= set(tmp_path.glob("data/*/hour=*"))
        assert all(
            (int(folder.name[5:]) + 1) * 3_600 + SEALED_AFTER_S <= max_time
            for folder in compacted_dirs
        )
        assert len(list(tmp_path.glob("commits/[0-9]*_delta_*"))) <= 9
    # Only the first hour partition was written twice, because it received a late row. Its old directory was deleted.
    assert sorted(folder.name for folder in compacted_dirs) == [
        "hour=0",
        "hour=0",
        "hour=1",
        "hour=2",
        "hour=3",
    ]
    assert len(list(tmp_path.glob("data/*/hour=*"))) == 4
    reopened = BatchTable(spark, str(tmp_path), "time BIGINT", "time", unchanged)
    assert (
        sorted(collect_rows(reopened.read()))
        == sorted(collect_rows(reopened.read_merged()))
        == sorted(zip(times))
    )


@pytest.mark.parametrize("policy, verdict", [("any", True), ("latest", False)])
def test_non_bot_verdict_overwrites_bot_verdict_only_with_latest_policy(
    spark, tmp_path, policy, verdict
):
    history = ClickHistory(spark, str(tmp_path), policy=policy)
    history.upsert(
        make_df(spark, [("a", 1, "id", "click", "url", True)], HISTORY_SCHEMA), 3
    )
    history.upsert(
        make_df(spark, [("a", 1, "id", "view", None, False)], HISTORY_SCHEMA), 8
    )
    assert collect_rows(ClickHistory.open(spark, str(tmp_path)).read()) == [
        ("a", 1, "id", "view", None, verdict, 3, 8, 2)
    ]
    with pytest.raises(ValueError, match="created as"):
        ClickHistory(spark, str(tmp_path), origin="line_id BIGINT", policy=policy)


def test_incremental_compaction_is_idempotent_and_writes_sorted_files(
    spark, awkward, tmp_path
):
    for _ in range(2):
        compacted_df = stores.history_compaction(
            spark, awkward, output=str(tmp_path), instalments=5
        )
        assert_matches_sql(compacted_df, stores_sql.HISTORY_COMPACTION, awkward)
    files = sorted(
        (file.removeprefix("file://") for file in compacted_df.inputFiles()),
        key=lambda file: Path(file).name,
    )
    keys = [
        (ip.encode(), time)
        for file in files
        for ip, time, *_ in collect_rows(pq.read_table(file))
    ]
    for hour in {time // 3600 for _, time in keys}:
        hour_keys = [key for key in keys if key[1] // 3600 == hour]
        assert hour_keys == sorted(hour_keys)


def test_compaction_repair_and_lookups_touch_only_affected_partitions(spark, tmp_path):
    def make_history_df(*hour_labels: tuple[int, bool]):
        rows = [
            ("a", hour * 3600, f"id{hour}", "click", "u", is_bot)
            for hour, is_bot in hour_labels
        ]
        return make_df(spark, rows, HISTORY_SCHEMA)

    def get_partition_dirs(df) -> dict[str, Path]:
        return {Path(file).parent.name: Path(file).parent for file in df.inputFiles()}

    history = ClickHistory(spark, str(tmp_path))
    history.upsert(make_history_df((0, False), (1, False), (2, False)), 0)
    history.compact()
    initial_dirs = get_partition_dirs(history.read())
    assert list(get_partition_dirs(history.table.read(spans=[(7_000, 7_100)]))) == [
        "hour=1"
    ]

    history.upsert(make_history_df((2, True), (3, False)), 1)
    assert history.read().count() == history.compact() == 4
    updated_dirs = get_partition_dirs(history.read())
    assert {
        name for name in updated_dirs if updated_dirs[name] != initial_dirs.get(name)
    } == {"hour=2", "hour=3"}

    history.amend(make_history_df((0, True)))
    reopened = ClickHistory.open(spark, str(tmp_path))
    assert {
        name
        for name, folder in get_partition_dirs(reopened.read()).items()
        if folder != updated_dirs[name]
    } == {"hour=0"}
    for path in map(Path, reopened.table.obsolete_paths()):
        (path.unlink if path.is_file() else partial(shutil.rmtree, path))()
    vacuumed_df = (
        ClickHistory.open(spark, str(tmp_path)).read().select("event_id", "is_bot")
    )
    assert sorted(collect_rows(vacuumed_df)) == [
        ("id0", True),
        ("id1", False),
        ("id2", True),
        ("id3", False),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_bot_detection",
        "stream_backlog_detection",
        "stream_hot_windows",
        "stream_verdict_updates",
        "stream_visits",
        "stream_ban_filter",
        "land_topic_clicks",
    ],
)
def test_streaming_jobs_compact_tables_while_running(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("botsieve.stores.keyed.BATCHES_PER_SWEEP", 1)
    monkeypatch.setattr("botsieve.stores.table.BATCHES_PER_COMPACTION", 2)
    result_df = getattr(streams, name)(spark, awkward, output=str(tmp_path), slices=4)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), awkward)
    assert list(tmp_path.glob("**/commits/*_hours_*"))


def test_backfill_relabel_leaves_no_corrections_for_rerun(spark, awkward, tmp_path):
    correction_count = stores.history_backfill_relabel(
        spark, awkward, output=str(tmp_path)
    ).count()
    repaired_df = ClickHistory.open(spark, str(tmp_path)).read()
    original_df = stores.history_upsert_last_write(spark, awkward).drop("batch_id")
    assert (
        repaired_df.drop(*PROVENANCE_COLUMNS).exceptAll(original_df).count()
        == correction_count
        > 0
    )
    assert repaired_df.count() == original_df.count()
    assert compute_verdict_corrections(repaired_df).isEmpty()
    assert stores.history_backfill_relabel(
        spark, awkward, output=str(tmp_path)
    ).isEmpty()


def test_merged_corrections_match_full_recompute(spark, awkward, tmp_path):
    for _ in range(2):
        stores.late_click_corrections(spark, awkward, output=str(tmp_path))
        merged_df = ClickHistory.open(spark, str(tmp_path)).read()
        assert_matches_sql(
            merged_df.select("event_id", "ip", "event_time", "type", "url", "is_bot"),
            WINDOWED_BOT_DETECTION,
            awkward,
        )


@pytest.mark.parametrize(
    "expiry, entry", [("event", (100, 700)), ("write", (0, 1_100))]
)
def test_stale_burst_overwrites_entry_only_with_write_expiry(
    spark, tmp_path, expiry, entry
):
    registry = BotRegistry(spark, str(tmp_path), expiry=expiry)
    registry.upsert(
        make_df(spark, [("a", timestamp_at(100))], BOTS_SCHEMA),
        0,
        lit(timestamp_at(100)),
    )
    for _ in range(2):
        registry.upsert(
            make_df(spark, [("a", timestamp_at(0))], BOTS_SCHEMA),
            1,
            lit(timestamp_at(500)),
        )
    assert entries(registry) == {"a": entry}


def test_registry_entry_is_evicted_exactly_at_expiry(spark, tmp_path):
    registry = BotRegistry(spark, str(tmp_path), ttl_s=120)
    registry.upsert(
        make_df(spark, [("a", timestamp_at(0)), ("b", timestamp_at(1))], BOTS_SCHEMA),
        0,
        lit(timestamp_at(119.999)),
    )
    assert set(entries(registry)) == {"a", "b"}
    assert [row.ip for row in registry.active(lit(timestamp_at(120))).collect()] == [
        "b"
    ] and registry.active().isEmpty()
    registry.upsert(make_df(spark, [], BOTS_SCHEMA), 1, lit(timestamp_at(120)))
    assert entries(registry) == {"b": (1, 121)}


def test_rebuild_overwrites_registry_and_accepts_later_batches(
    spark, awkward, tmp_path
):
    BotRegistry(spark, str(tmp_path)).upsert(
        make_df(spark, [("stale", timestamp_at(10**8))], BOTS_SCHEMA),
        4,
        lit(timestamp_at(0)),
    )
    rebuilt_ips = {
        row.ip
        for row in stores.registry_rebuild_from_clicks(
            spark, awkward, output=str(tmp_path)
        ).collect()
    }
    registry = BotRegistry(spark, str(tmp_path))
    registry.upsert(
        make_df(spark, [("next", timestamp_at(0))], BOTS_SCHEMA),
        5,
        lit(timestamp_at(0)),
    )
    assert rebuilt_ips and set(entries(registry)) == {*rebuilt_ips, "next"}
