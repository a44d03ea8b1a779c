"""Helpers for building small inputs and for comparing results with DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.session import session_options
from botsieve.sources.tables import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START_EPOCH_S = 1_700_000_040


def get_dataset_dir(name: str) -> str:
    """Return the directory of a shared dataset, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(offset_s: float) -> datetime:
    """Return the UTC timestamp ``offset_s`` seconds after ``START_EPOCH_S``."""
    return EPOCH + timedelta(seconds=START_EPOCH_S + offset_s)


def offsets(pattern: str) -> list[int]:
    """Expand a pattern into time offsets: ``"19@0 1@9"`` means 19 clicks at second 0 and one at second 9."""
    return [
        int(second)
        for part in pattern.split()
        for count, second in [part.split("@")]
        for _ in range(int(count))
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from Python rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from Python rows and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_clicks_df(
    spark: SparkSession, times_by_ip: dict[str | None, Iterable[int | None]]
) -> DataFrame:
    """Build an ``event_id, ip, event_time`` DataFrame from each IP's click times. Event IDs ascend in input order."""
    clicks = [
        (ip, event_time)
        for ip, event_times in times_by_ip.items()
        for event_time in event_times
    ]
    rows = [(f"{i:06d}", ip, event_time) for i, (ip, event_time) in enumerate(clicks)]
    return make_df(spark, rows, "event_id STRING, ip STRING, event_time BIGINT")


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    run_job: Callable[[SparkSession, str], object],
) -> dict[str, Future]:
    """Call ``run_job`` in a thread pool for the ``name`` of every selected test that uses the requesting fixture.

    Jobs on small tables are dominated by query planning rather than execution. Each job gets its own SparkSession.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as executor:
        return {
            name: executor.submit(run_job, spark.newSession(), name) for name in names
        }


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to epoch microseconds."""
    table = _as_arrow(result)
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the DataFrame's Parquet scans, before any filter or join."""
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        measured_df = df.selectExpr("*", "0 AS measured")
        measured_df.collect()
    leaves = measured_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, showing a few mismatches on failure."""
    actual = Counter(actual)
    expected = Counter(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that the result matches the query's schema and rows, within float tolerance. Return the row count."""
    actual, expected = _as_arrow(result), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert actual_type == expected_type or (
            pa.types.is_timestamp(actual_type) and pa.types.is_timestamp(expected_type)
        )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    assert_same_rows(
        collect_rows(actual.select(exact_columns)),
        collect_rows(expected.select(exact_columns)),
    )
    if float_columns:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in exact_columns])
            for table in (actual, expected)
        )
    for name in float_columns:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), abs=1e-9
        )
    return actual.num_rows
