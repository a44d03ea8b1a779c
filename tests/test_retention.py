"""Tests for expiring old history clicks and checkpointed counts, including incremental and interrupted runs."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from botsieve.operators.rules import WindowRule
from botsieve.plans import stores, stores_sql
from botsieve.sources.replay import Replay
from botsieve.stores.files import Folder
from botsieve.stores.history import HISTORY_SCHEMA, ClickHistory
from botsieve.stores.retention import expire_clicks, build_retention_report
from botsieve.streaming.activity import HotWindowAlerts
from botsieve.streaming.detector import start_labelling
from tests.support import START_EPOCH_S, assert_matches_sql, make_df, collect_rows
from tests.test_cli import run_cli
from tests.test_jobs_against_sql import fail_on_nth_call
from tests.test_streaming import SETTINGS, make_lagging_click_stream


def clicks(spark, *rows: tuple[int, bool]):
    return make_df(
        spark,
        [("a", time, f"id{time}", "click", "url", is_bot) for time, is_bot in rows],
        HISTORY_SCHEMA,
    )


def read_event_times_on_disk(table_dir: Path) -> set[int]:
    files = table_dir.glob("data/**/*.parquet")
    return {
        time
        for file in files
        for time in pq.ParquetFile(file).read(["event_time"])["event_time"].to_pylist()
    }


def delete_paths(paths: list[str]) -> None:
    for path in map(Path, paths):
        (Path.unlink if path.is_file() else shutil.rmtree)(path)


def deliver(source: Replay, query, *batch_indexes: int) -> None:
    """Process any pending input, then release and process the given batches in order and stop the query."""
    try:
        query.processAllAvailable()
        for batch_index in batch_indexes:
            source.release(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()


@pytest.fixture
def expire(spark, monkeypatch, capsys):
    """Return a helper that runs the ``expire`` command and deletes the paths it prints.

    The cutoff is given in seconds after ``START_EPOCH_S``.
    """

    def expire_and_delete(target_args: str, cutoff_offset_s: int) -> None:
        monkeypatch.setattr(
            "botsieve.cli.time",
            SimpleNamespace(time=lambda: START_EPOCH_S + cutoff_offset_s),
        )
        run_cli(spark, f"expire {target_args} --retention-s 0")
        delete_paths(capsys.readouterr().out.splitlines())

    return expire_and_delete


def test_expiry_uses_exclusive_cutoff_counts_merged_labels_and_skips_later_partitions(
    spark, tmp_path
):
    history = ClickHistory(spark, str(tmp_path))
    history.upsert(
        clicks(
            spark,
            (-1, True),
            (10, False),
            (4_999, False),
            (5_000, True),
            (90_000, False),
        ),
        0,
    )
    history.compact()
    history.upsert(clicks(spark, (10, True)), 1)
    later_partition_files = [
        file for file in history.read().inputFiles() if "hour=25" in file
    ]
    expire_clicks(history, 5_000)
    daily_counts = sorted(collect_rows(build_retention_report(history)))
    assert daily_counts == [
        ("a", -1, 1, 1, 0, 0),
        ("a", 0, 2, 1, 1, 1),
        ("a", 1, 0, 0, 1, 0),
    ]
    assert read_event_times_on_disk(tmp_path) == {5_000, 90_000}
    assert later_partition_files and set(later_partition_files) <= set(
        history.read().inputFiles()
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_expiry_causes_no_data_loss_or_double_counting(
    spark, tmp_path, monkeypatch, commit
):
    ClickHistory(spark, str(tmp_path)).upsert(
        clicks(spark, (10, True), (20, False), (900, False)), 0
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="injected failure"
    ):
        patch.setattr(Folder, "touch", fail_on_nth_call(Folder.touch, commit))
        expire_clicks(ClickHistory.open(spark, str(tmp_path)), 100)
    ClickHistory.open(spark, str(tmp_path)).upsert(clicks(spark, (30, True)), 1)
    history = ClickHistory.open(spark, str(tmp_path))
    for cutoff in (100, 100, 15):
        expire_clicks(history, cutoff)
    assert {10, 20, 30} <= read_event_times_on_disk(
        tmp_path
    ), "files of earlier runs are only listed"

    delete_paths(history.table.obsolete_paths())
    assert collect_rows(
        build_retention_report(ClickHistory.open(spark, str(tmp_path)))
    ) == [("a", 0, 3, 2, 1, 0)]
    assert read_event_times_on_disk(tmp_path) == {900}


def test_incremental_expiry_of_existing_history_matches_single_pass(
    spark, awkward, tmp_path
):
    stores.history_upsert_last_write(
        spark, awkward, output=str(tmp_path), instalments=3
    )
    for retention_s in (86_400, 19_000, 2_500, 2_500):
        report_df = stores.history_retention(
            spark, awkward, history=str(tmp_path), retention_s=retention_s
        )
    assert_matches_sql(
        report_df,
        stores_sql.HISTORY_RETENTION.replace("- 86400 FROM", "- 2500 FROM"),
        awkward,
    )
    assert not report_df.filter(
        "expired_bot_clicks > 0 AND kept_bot_clicks > 0"
    ).isEmpty()


def start_labelling_query(spark, source: Replay, base_dir: Path):
    history = ClickHistory(spark, f"{base_dir}/history")
    return start_labelling(
        source.stream, history, f"{base_dir}/checkpoint", WindowRule(), SETTINGS
    )


def bot_clicks(spark, base_dir: Path) -> int:
    return (
        ClickHistory.open(spark, f"{base_dir}/history").read().filter("is_bot").count()
    )


def test_late_click_just_after_cutoff_is_labelled_using_pre_cutoff_counts(
    spark, tmp_path, expire
):
    source = make_lagging_click_stream(
        spark, tmp_path, "1@0", "19@4995 1@9000", "1@5003"
    )
    deliver(source, start_labelling_query(spark, source, tmp_path), 0, 1)
    expire(f"--history {tmp_path}/history --checkpoint {tmp_path}/checkpoint", 5_000)
    deliver(source, start_labelling_query(spark, source, tmp_path), 2)
    assert bot_clicks(spark, tmp_path) == 1
    assert START_EPOCH_S not in read_event_times_on_disk(tmp_path / "checkpoint/counts")


def test_failed_batch_can_be_retried_after_expiry(spark, tmp_path, monkeypatch, expire):
    source = make_lagging_click_stream(spark, tmp_path, "1@0 19@9000", "1@9005")
    deliver(source, start_labelling_query(spark, source, tmp_path), 0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="injected failure"
    ):
        patch.setattr(Folder, "touch", fail_on_nth_call(Folder.touch, 2))
        deliver(source, start_labelling_query(spark, source, tmp_path), 1)
    expire(f"--history {tmp_path}/history --checkpoint {tmp_path}/checkpoint", 5_000)
    deliver(source, start_labelling_query(spark, source, tmp_path))
    assert bot_clicks(spark, tmp_path) == 20


def test_live_table_recomputes_back_to_cutoff_and_fails_on_expired_counts(
    spark, tmp_path, expire
):
    source = make_lagging_click_stream(
        spark, tmp_path, "19@0 19@4975 1@9000", "1@9001", "1@4984", "1@5"
    )
    alerts = HotWindowAlerts(spark, f"{tmp_path}/alerts")
    checkpoint = f"{tmp_path}/checkpoint"
    deliver(source, alerts.start(source.stream, checkpoint, SETTINGS), 0, 1)
    expire(f"--checkpoint {checkpoint}", 4_984)
    with pytest.raises(StreamingQueryException, match="Batch 3 .* counts have expired"):
        deliver(source, alerts.start(source.stream, checkpoint, SETTINGS), 2, 3)
    assert collect_rows(alerts.read()) == [
        ("a", START_EPOCH_S + 4_975, START_EPOCH_S + 4_985, 20)
    ]
