"""Tests for auditing the stored click history against the source topic."""

from __future__ import annotations

from pyspark.sql.functions import col

from botsieve.cli import build_parser
from botsieve.plans import ingest, ingest_sql, streams
from botsieve.sources.tables import read_table
from botsieve.sources.topics import KafkaTopic
from botsieve.stores.audit import audit_history
from botsieve.stores.history import ClickHistory
from tests.support import assert_same_rows, collect_rows, run_sql


def test_audit_passes_valid_history_and_reports_exactly_the_injected_errors(
    spark, awkward, tmp_path
):
    stored_df = streams.stream_bot_detection(
        spark, awkward, output=str(tmp_path / "sound"), slices=2
    )
    files_before = sorted(tmp_path.rglob("*"))
    records_df = read_table(spark, awkward, "click_topic")
    audit = audit_history(
        records_df, ClickHistory.open(spark, f"{tmp_path}/sound/history")
    )
    [totals] = run_sql(ingest_sql.RECONCILE_TOPIC_WITH_HISTORY, awkward).to_pylist()
    assert audit.problems.isEmpty() and (audit.ingested, audit.stored) == (
        totals["ingested"],
        totals["stored"],
    )
    assert sorted(tmp_path.rglob("*")) == files_before

    offset_bucket = col("record_offset") % 10
    corrupted_df = stored_df.filter(offset_bucket != 0).withColumn(
        "is_bot", col("is_bot") != (offset_bucket == 1)
    )
    ClickHistory(spark, f"{tmp_path}/damaged", KafkaTopic.origin).upsert(
        corrupted_df, 0
    )
    command = f"audit --data {awkward} --history {tmp_path}/damaged --result {tmp_path}/problems"
    args = build_parser().parse_args(command.split())
    args.handler(spark, args)
    clicks = collect_rows(
        stored_df.select("partition_id", "record_offset", "ip", "event_time", "is_bot")
    )
    expected = [
        (*click, None, is_bot, "missing")
        for *click, is_bot in clicks
        if click[1] % 10 == 0
    ]
    expected += [
        (*click, not is_bot, is_bot, "wrong_verdict")
        for *click, is_bot in clicks
        if click[1] % 10 == 1
    ]
    assert_same_rows(collect_rows(spark.read.parquet(f"{tmp_path}/problems")), expected)


def test_history_without_offsets_is_matched_on_event_id(spark, awkward, tmp_path):
    ingest.reconcile_topic_with_history(spark, awkward, output=str(tmp_path))
    records_df = read_table(spark, awkward, "click_topic")
    history = ClickHistory.open(spark, str(tmp_path))
    assert audit_history(records_df, history).problems.isEmpty()
    other_topic_audit = audit_history(records_df, history, source="another topic")
    assert (
        other_topic_audit.problems.filter("problem = 'missing'").count()
        == other_topic_audit.stored
        > 0
    )
