"""Streaming ingestion upstream of the detector: log lines to the topic, and the topic to a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds, uuid
from pyspark.sql.streaming import StreamingQuery

from botsieve.operators.decoding import (
    conform_clicks,
    decode_records,
    with_event_id,
    wrap_envelope,
)
from botsieve.sources.topics import Topic, get_record_key_columns
from botsieve.stores.table import BatchTable, unchanged
from botsieve.streaming.runtime import (
    StreamSettings,
    fan_out,
    validate_stores_match_checkpoint,
    start,
)


def publish_clicks(
    lines: DataFrame,
    topic: Topic,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Publish each line of a log stream as one record wrapped in an envelope. Nothing is parsed or dropped.

    Text files have no line numbers, so a random ``line_id`` is generated if the column is missing. A folder topic
    commits each batch once, so the id is stable after the commit; Kafka assigns its own offsets.
    """
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", uuid())
    return start(
        lines.sparkSession, topic.publisher(wrap_envelope(lines)), checkpoint, settings
    )


class LandedClicks:
    """A typed, deduplicated table of a topic's records. ``origin`` is the schema of the leading record key columns.

    A redelivered record keeps its ``appended_at``, so each batch is deduplicated only against stored rows in the same
    arrival time range. Deduplication is unaffected by partition lag or by the click's event time.
    """

    _COLUMNS = "event_id STRING, type STRING, ip STRING, url STRING, event_time BIGINT, datetime TIMESTAMP"

    def __init__(self, spark: SparkSession, path: str, origin: str) -> None:
        schema = f"{origin}, {self._COLUMNS}, arrived BIGINT"
        self._table = BatchTable(spark, path, schema, "arrived", unchanged, ["arrived"])

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
        *,
        source: str = "",
        drop_redelivered: bool = True,
    ) -> StreamingQuery:
        """Start or resume the job. ``drop_redelivered`` can be disabled if the source never redelivers a record."""
        validate_stores_match_checkpoint(
            records.sparkSession, checkpoint, self._table.has_batches
        )
        key_columns = get_record_key_columns(records)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if drop_redelivered:
                min_ts, max_ts = batch_df.selectExpr(
                    "min(arrived)", "max(arrived)"
                ).first()
                existing_df = self._table.read(
                    before=batch_id, spans=[] if min_ts is None else [(min_ts, max_ts)]
                )
                batch_df = batch_df.distinct().join(
                    existing_df, key_columns, "left_anti"
                )
            decoded_df = with_event_id(decode_records(batch_df), key_columns, source)
            self._table.append(
                conform_clicks(decoded_df, keep=[*key_columns, "arrived"]), batch_id
            )

        return fan_out(
            records.withColumn("arrived", unix_seconds("appended_at")),
            [write_batch],
            checkpoint,
            settings,
        )

    def read(self) -> DataFrame:
        """Return the record key columns followed by the typed click columns. Malformed records have null fields."""
        return self._table.read().drop("arrived")
