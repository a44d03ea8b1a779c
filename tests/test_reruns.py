"""Tests for rerunning jobs on an existing output with additional input or a changed option."""

from __future__ import annotations

import pytest

from botsieve.plans import ingest, stores, streams
from botsieve.sources.tables import ARRIVAL_COLUMNS, SCHEMAS
from botsieve.stores.history import ClickHistory
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_rows,
    run_concurrently,
    write_tables,
)
from tests.test_jobs_against_sql import JOBS, STREAM_SQL, TABLE_SQL

RESUMING_TABLE_JOBS = [
    "reconcile_topic_with_history",
    "late_click_corrections",
    "history_upsert_last_write",
    "history_compaction",
    "history_retention",
    "active_bots",
    "registry_upsert_write_ttl",
]


@pytest.fixture(scope="module")
def earlier(tmp_path_factory) -> str:
    """Write a snapshot of the edge-case tables taken halfway through ingestion."""
    tables = build_edge_case_tables()
    order_columns = {
        **ARRIVAL_COLUMNS,
        "history_writes": "batch_id",
        "registry_writes": "batch_id",
    }
    for name, column in order_columns.items():
        column_index = [field.split()[0] for field in SCHEMAS[name].split(",")].index(
            column
        )
        if rows := list(tables.get(name, [])):
            median = sorted(row[column_index] for row in rows)[len(rows) // 2]
            tables[name] = [row for row in rows if row[column_index] < median]
    tables["click_archive"] = list(tables["click_archive"])[::2]
    return write_tables(tmp_path_factory.mktemp("earlier"), **tables)


@pytest.fixture(scope="module")
def after_growth(request, spark, earlier, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reruns")

    def run_twice(session, name: str):
        is_replayed = name in STREAM_SQL and name != "resend_archive"
        options = {"output": str(output_dir / name)} | (
            {"slices": 1} if is_replayed else {}
        )
        JOBS[name](session, earlier, **options)
        return JOBS[name](session, awkward, **options).toArrow()

    return run_concurrently(request, spark, run_twice)


@pytest.mark.parametrize("name", [*STREAM_SQL, *RESUMING_TABLE_JOBS])
def test_incremental_rerun_matches_fresh_run(after_growth, awkward, name):
    assert (
        assert_matches_sql(
            after_growth[name].result(), {**TABLE_SQL, **STREAM_SQL}[name], awkward
        )
        > 0
    )


def test_ingest_picks_up_out_of_order_lines_and_rejects_truncated_log(spark, tmp_path):
    lines = list(build_edge_case_tables()["click_log"])[:20]
    output = str(tmp_path / "output")
    for run_index, input_lines in enumerate([lines[::2], lines]):
        data_dir = write_tables(tmp_path / str(run_index), click_log=input_lines)
        published_df = streams.log_to_topic_ingest(spark, data_dir, output=output)
        assert sorted(collect_rows(published_df.select("line_id"))) == sorted(
            line[:1] for line in input_lines
        )
    with pytest.raises(ValueError, match="lost rows"):
        streams.log_to_topic_ingest(spark, str(tmp_path / "0"), output=output)


def test_rerun_upserts_new_corrections_into_history(spark, earlier, awkward, tmp_path):
    for data_dir in (earlier, awkward):
        stores.late_click_corrections(spark, data_dir, output=str(tmp_path))
    history_df = ClickHistory.open(spark, str(tmp_path)).read()
    labelled_df = history_df.select(
        "event_id", "ip", "event_time", "type", "url", "is_bot"
    )
    assert_matches_sql(labelled_df, TABLE_SQL["windowed_bot_detection"], awkward)


@pytest.mark.parametrize(
    "job, option",
    [
        (stores.active_bots, "ttl_minutes"),
        (stores.registry_upsert_write_ttl, "ttl_minutes"),
        (streams.stream_bot_registry, "ttl_minutes"),
        (streams.stream_clicks_while_listed, "ttl_minutes"),
        (ingest.reconcile_topic_with_history, "lateness_s"),
    ],
)
def test_rerun_with_changed_option_raises(spark, empty, tmp_path, job, option):
    job(spark, empty, output=str(tmp_path))
    with pytest.raises(ValueError, match="created as"):
        job(spark, empty, output=str(tmp_path), **{option: 1})
