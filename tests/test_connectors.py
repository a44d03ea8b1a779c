"""Tests for the detector's use of the Kafka, Cassandra and Redis connectors.

No server is involved. Fake data sources store rows in files and record the options they receive, so these tests
cover the row schemas and connector options, not the connectors themselves.
"""

from __future__ import annotations

import json
import pickle
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from botsieve.sources.logs import stream_click_lines
from botsieve.sources.topics import KafkaTopic
from botsieve.stores.connectors import CASSANDRA_TABLE, CassandraHistory, RedisRegistry
from botsieve.stores.history import HISTORY_SCHEMA
from botsieve.stores.registry import BotRegistry
from botsieve.streaming.ingest import publish_clicks
from botsieve.streaming.live import start_live_detector
from botsieve.streaming.runtime import StreamSettings


def make_fake_data_source(name: str, schema_ddl: str) -> type[DataSource]:
    """Create a data source backed by pickle files in its ``folder`` option, defined locally to serialize by value."""

    def load_rows(options) -> list[tuple]:
        files = sorted(Path(options["folder"]).glob("*.rows"))
        return [row for file in files for row in pickle.loads(file.read_bytes())]

    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            return iter(load_rows(self.options))

        def write(self, rows):
            temp_path = (
                Path(self.options["folder"]) / f"{time.time_ns()}-{uuid.uuid4().hex}"
            )
            temp_path.write_bytes(pickle.dumps([tuple(row) for row in rows]))
            temp_path.rename(temp_path.with_suffix(".rows"))
            return WriterCommitMessage()

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = dict(options)

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            rows = load_rows(self.options)
            return iter(rows[start["next"] :]), {"next": len(rows)}

        def readBetweenOffsets(self, start, end):
            return iter(load_rows(self.options)[start["next"] : end["next"]])

    class FakeDataSource(DataSource):
        def __init__(self, options):
            super().__init__(options)
            (Path(options["folder"]) / "options.json").write_text(
                json.dumps(dict(options))
            )

        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema_ddl

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return FakeReaderWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    return FakeDataSource


@pytest.fixture
def folders(spark, tmp_path) -> dict[str, Path]:
    schemas = {
        "broker": "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
        "wide_rows": f"{HISTORY_SCHEMA}, minute BIGINT",
        "hashes": "ip STRING, last_bot_activity TIMESTAMP, expires_at TIMESTAMP",
    }
    for name, schema in schemas.items():
        (tmp_path / name).mkdir()
        spark.dataSource.register(make_fake_data_source(name, schema))
    return {name: tmp_path / name for name in schemas}


def test_live_detector_passes_expected_options_and_rows_to_connectors(
    spark, tmp_path, folders
):
    def make_options(name: str) -> dict[str, str]:
        return {"folder": str(folders[name])}

    def read_options_and_rows(name: str) -> tuple[dict, list[tuple]]:
        rows = [
            row
            for file in sorted(folders[name].glob("*.rows"))
            for row in pickle.loads(file.read_bytes())
        ]
        return json.loads((folders[name] / "options.json").read_text()), rows

    now = int(time.time())
    value = json.dumps(
        {
            "payload": json.dumps(
                {"type": "click", "ip": "a", "event_time": now, "url": "u"}
            )
        }
    ).encode()
    topic = KafkaTopic(
        "broker.example:9092", options=make_options("broker"), source="broker"
    )
    history = CassandraHistory(
        spark, "traffic", "clicks", make_options("wide_rows"), source="wide_rows"
    )
    registry = RedisRegistry(
        BotRegistry(spark, str(tmp_path / "registry")),
        options=make_options("hashes"),
        source="hashes",
    )
    for batch_index, offsets in enumerate((range(19), range(19, 20))):
        records = [
            (0, offset, datetime.fromtimestamp(now, UTC), value) for offset in offsets
        ]
        (folders["broker"] / f"{batch_index}.rows").write_bytes(pickle.dumps(records))
        query = start_live_detector(
            spark,
            topic,
            history,
            registry,
            str(tmp_path / "checkpoint"),
            settings=StreamSettings(state_partitions=2),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    options, _ = read_options_and_rows("broker")
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "broker.example:9092",
        "click-stream",
    )
    assert options["startingoffsets"] == "latest"

    options, written_rows = read_options_and_rows("wide_rows")
    assert (options["keyspace"], options["table"], len(written_rows)) == (
        "traffic",
        "clicks",
        39,
    )
    latest_by_key = {row[:3]: row[3:] for row in written_rows}
    assert list(latest_by_key.values()) == [("click", "u", True, now // 60)] * 20
    assert "PRIMARY KEY ((ip, minute), " in CASSANDRA_TABLE

    options, [(ip, last_bot_activity, expires_at)] = read_options_and_rows("hashes")
    assert (options["table"], options["key.column"]) == ("bots", "ip")
    assert now + 600 - time.time() <= int(options["ttl"]) <= 600
    assert (ip, last_bot_activity.timestamp(), expires_at.timestamp()) == (
        "a",
        now,
        now + 600,
    )


def test_publish_clicks_writes_only_value_column_with_json_envelope(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "clicks.txt").write_text('{"ip":"a"}\n\n')
    topic = KafkaTopic(
        "broker.example:9092",
        options={"path": str(tmp_path / "sent")},
        source="parquet",
    )
    query = publish_clicks(
        stream_click_lines(spark, str(tmp_path / "log")),
        topic,
        str(tmp_path / "checkpoint"),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    published_df = spark.read.parquet(str(tmp_path / "sent"))
    assert published_df.dtypes == [("value", "binary")]
    assert sorted(
        json.loads(row.value)["payload"] for row in published_df.collect()
    ) == ["", '{"ip":"a"}']
