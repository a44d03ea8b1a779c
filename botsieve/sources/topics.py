"""The message topic between the log and the detector, backed by either Kafka or a folder.

A record stream has ``record_value``, ``appended_at`` and one or more key columns that identify a record.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from botsieve.stores.files import Folder

StartingOffsets = Literal["earliest", "latest"]

DEFAULT_TOPIC = "click-stream"
RECORD_COLUMNS = ("appended_at", "record_value")


def get_record_key_columns(records: DataFrame) -> list[str]:
    """Return the names of the key columns that identify a record."""
    return [name for name in records.columns if name not in RECORD_COLUMNS]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package; ``options`` are passed through to the connector."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    source: str = "kafka"

    origin = "partition_id BIGINT, record_offset BIGINT"

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer. Messages have no key, so a hot IP does not cause partition skew."""
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        return (
            records.select(col("record_value").alias("value"))
            .writeStream.format(self.source)
            .options(**kafka_options)
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: StartingOffsets = "latest",
    ) -> DataFrame:
        """Stream the topic. ``starting_offsets`` applies to the first run; later runs use the checkpointed offsets."""
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        messages = (
            spark.readStream.format(self.source)
            .options(**{**kafka_options, **self.options})
            .load()
        )
        return messages.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("appended_at"),
            col("value").alias("record_value"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. ``origin`` is the DDL schema of the record key columns."""

    path: str
    origin: str = "line_id STRING"
    name: str = DEFAULT_TOPIC

    @property
    def schema(self) -> str:
        """The DDL schema of a stored record."""
        return f"{self.origin}, appended_at TIMESTAMP, record_value BINARY"

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once stream writer that commits each batch atomically."""
        column_names = [column_ddl.split()[0] for column_ddl in self.schema.split(",")]
        return (
            records.select(*column_names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: StartingOffsets = "earliest",
    ) -> DataFrame:
        """Stream the topic. With ``"latest"``, records published before the first run are skipped."""
        Folder(spark, self.path).make()
        records = spark.readStream.schema(self.schema).parquet(self.path)
        if starting_offsets == "earliest":
            return records
        published_at = unix_micros("_metadata.file_modification_time")
        checkpoint_folder = Folder(spark, checkpoint)
        if not checkpoint_folder.exists("backlog_end"):
            checkpoint_folder.write_once(
                "backlog_end",
                str(self.read(spark).select(F.max(published_at)).first()[0] or 0),
            )
        return records.filter(
            published_at > int(checkpoint_folder.read_text("backlog_end"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published records as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path)


Topic = KafkaTopic | FolderTopic
