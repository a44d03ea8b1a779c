"""Schemas and I/O helpers for the captured tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

SCHEMAS = {
    "click_events": "event_id STRING, type STRING, ip STRING, event_time BIGINT, url STRING, received_at TIMESTAMP",
    "click_topic": "partition_id BIGINT, record_offset BIGINT, appended_at TIMESTAMP, record_value BINARY",
    "click_log": "line_id BIGINT, log_file STRING, appended_at TIMESTAMP, line STRING",
    "click_archive": "type STRING, ip STRING, event_time BIGINT, datetime TIMESTAMP, url STRING",
    "history_writes": (
        "ip STRING, event_time BIGINT, event_id STRING, type STRING, url STRING, is_bot BOOLEAN,"
        " batch_id BIGINT, written_at TIMESTAMP"
    ),
    "registry_writes": "ip STRING, last_bot_activity TIMESTAMP, batch_id BIGINT, written_at TIMESTAMP",
    "ip_bans": "bot_ip STRING, banned_since TIMESTAMP, banned_due TIMESTAMP",
    "ip_reviews": "review_id BIGINT, ip STRING, is_bot BOOLEAN, reviewed_at TIMESTAMP",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, props STRING",
}

ARRIVAL_COLUMNS = {
    "click_events": "received_at",
    "click_topic": "appended_at",
    "click_log": "appended_at",
    "registry_writes": "written_at",
    "ip_reviews": "reviewed_at",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_clicks(
    spark: SparkSession, data_dir: str, name: str = "click_events"
) -> DataFrame:
    """Read a click table, dropping rows with a null ``ip`` or ``event_time``, which the rules cannot evaluate."""
    return read_table(spark, data_dir, name).filter(
        "ip IS NOT NULL AND event_time IS NOT NULL"
    )


def latest_arrival(spark: SparkSession, data_dir: str, name: str) -> Column:
    """Return the table's latest arrival time as a literal, so filters on it can be pushed down to the scan."""
    micros = (
        read_table(spark, data_dir, name)
        .agg(unix_micros(F.max(ARRIVAL_COLUMNS[name])))
        .first()[0]
    )
    return timestamp_micros(lit(micros).cast("long"))


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not already exist, and read it back."""
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
