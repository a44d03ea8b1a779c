"""End-to-end CLI tests, from log generation to history compaction and expiry."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from botsieve.cli import build_parser
from botsieve.session import (
    CHECKPOINT_SETTING,
    truncate_lineage,
    get_shared_folder,
    resolve_work_folder,
)
from botsieve.stores.counts import ClickCounts
from botsieve.stores.history import ClickHistory
from botsieve.stores.registry import BotRegistry
from botsieve.stores.retention import build_retention_report


def run_cli(spark, command: str) -> None:
    args = build_parser().parse_args(command.split())
    args.handler(spark, args)


def test_live_run_skips_backlog_and_restart_resumes_from_checkpoint(
    spark, tmp_path, capsys, monkeypatch
):
    stream_args = f"--topic-folder {tmp_path}/topic --once --checkpoint {tmp_path}"
    store_args = f"--history {tmp_path}/history --registry {tmp_path}/registry"
    detect_command = f"detect {stream_args}/detector {store_args} --state-partitions 2"

    def generate_and_ingest(count: int, seed: int) -> None:
        run_cli(
            spark,
            f"generate --log {tmp_path}/log --count {count} --events-per-second 50 --seed {seed}",
        )
        run_cli(spark, f"ingest --log {tmp_path}/log {stream_args}/ingest")

    run_cli(spark, f"ingest --log {tmp_path}/log {stream_args}/ingest")
    generate_and_ingest(500, seed=1)
    run_cli(spark, detect_command)
    for count, seed in ((100, 2), (19, 3)):
        generate_and_ingest(count, seed)
        run_cli(spark, detect_command)
    run_cli(spark, f"compact --history {tmp_path}/history")

    history_df = ClickHistory.open(spark, f"{tmp_path}/history").read()
    assert dict(history_df.groupBy("is_bot").count().collect()) == {
        True: 100,
        False: 19,
    }
    registry_df = BotRegistry(spark, f"{tmp_path}/registry").read()
    assert [row.ip for row in registry_df.collect()] == [
        history_df.filter("is_bot").first().ip
    ]
    assert f"{tmp_path}/history/data/" in capsys.readouterr().out

    # Advance the clock by two minutes so that no new click can share a window with the stored counts.
    monkeypatch.setattr(
        "botsieve.cli.time", SimpleNamespace(time=lambda: time.time() + 120)
    )
    run_cli(
        spark,
        f"expire --history {tmp_path}/history --checkpoint {tmp_path}/detector --retention-s 0",
    )
    expired_history = ClickHistory.open(spark, f"{tmp_path}/history")
    assert (
        expired_history.read().isEmpty()
        and ClickCounts(spark, f"{tmp_path}/detector").table.read().isEmpty()
    )
    assert build_retention_report(expired_history).selectExpr(
        "sum(expired_clicks)", "sum(expired_bot_clicks)"
    ).first() == (119, 100)


def test_job_keyword_arguments_are_exposed_as_cli_options(spark, awkward, tmp_path):
    run_cli(
        spark, f"top_bot_ips_by_day --data {awkward} --limit 1 --result {tmp_path}/top"
    )
    assert {
        row.day_rank for row in spark.read.parquet(f"{tmp_path}/top").collect()
    } == {1}


def test_detect_requires_topic_and_both_stores():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "detect --checkpoint c --topic-folder t --history h".split()
        )


def test_expire_requires_a_target(spark):
    with pytest.raises(SystemExit, match="--history"):
        run_cli(spark, "expire --retention-s 0")


def test_work_folder_defaults_to_shared_folder_and_cluster_requires_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    assert resolve_work_folder(spark, None, "job").startswith(get_shared_folder(spark))
    assert resolve_work_folder(spark, None, "job") != resolve_work_folder(
        spark, None, "job"
    )

    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default: {CHECKPOINT_SETTING: str(tmp_path)}.get(name),
    )
    assert truncate_lineage(spark.range(3)).count() == 3 and list(
        tmp_path.glob("*/rdd-*")
    )

    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(spark)
