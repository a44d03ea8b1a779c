"""Shared utilities for streaming jobs: settings, watermarking and writing micro-batches to sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.operators.decoding import LATENESS_S, is_valid_click
from botsieve.session import materialize, micro_batch, session_options
from botsieve.stores.files import Folder, make_temp_name
from botsieve.stores.lookup import MAX_NAMED_KEYS

Sink = Callable[[DataFrame, int], None]
Prepare = Callable[[DataFrame, int], DataFrame]

_STREAM_OPTIONS = {
    # No job waits for the watermark before writing, so no-data micro-batches would produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Push down each IP in a lookup to the Parquet page index, rather than just their min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_NAMED_KEYS),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Event-time, state and trigger settings for a streaming job.

    A click is accepted if its ``event_time`` is within ``lateness_s`` of its arrival time. Batches are triggered every
    ``trigger_s`` seconds, or as soon as input is available if it is unset.

    The live tables retain counters in state long enough to handle a batch up to ``disorder_s`` behind an earlier one;
    a batch that lags further triggers a recount. State is stored in RocksDB across ``state_partitions`` partitions
    (default: the session's shuffle partitions). The partition count is fixed by the first run.
    """

    lateness_s: int = LATENESS_S
    disorder_s: int = 60
    state_partitions: int | None = None
    trigger_s: int | None = None

    @property
    def watermark_delay_s(self) -> int:
        """The watermark delay. It covers ``lateness_s`` twice, as one click may be that early and the next that late."""
        return 2 * self.lateness_s + self.disorder_s + 1


def with_lateness_watermark(
    df: DataFrame, arrival_col: str, settings: StreamSettings
) -> DataFrame:
    """Add ``is_accepted`` and a watermark on ``datetime``. Only clicks from a lagging source can fall behind it.

    Rejected rows use their arrival time, so that an outlier ``event_time`` cannot advance the watermark.
    """
    timestamp = when(col("is_accepted"), timestamp_seconds("event_time")).otherwise(
        col(arrival_col)
    )
    return (
        df.withColumn("is_accepted", is_valid_click(arrival_col, settings.lateness_s))
        .withColumn("datetime", timestamp)
        .withWatermark("datetime", f"{settings.watermark_delay_s} seconds")
    )


def is_new_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether ``checkpoint`` has no logged batches yet, ignoring partially written temporary files."""
    folder = Folder(spark, checkpoint)
    return not any(folder.names(subdir) for subdir in ("offsets", "commits", "state"))


def validate_stores_match_checkpoint(
    spark: SparkSession, checkpoint: str, has_batches: bool
) -> None:
    """Stores that another stream has numbered would skip a new stream's batches as repeats."""
    if has_batches and is_new_checkpoint(spark, checkpoint):
        raise ValueError(
            f"The stores were written by another stream than the one in {checkpoint}; use new stores"
        )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it has run before."""
    folder = Folder(spark, checkpoint)
    if folder.exists("offsets") and is_new_checkpoint(spark, checkpoint):
        # Stopping during the first batch can leave a temporary file in offsets/, which prevents Spark from starting.
        folder.rename("offsets", make_temp_name())
    options = dict(_STREAM_OPTIONS)
    if settings.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    if settings.trigger_s:
        writer = writer.trigger(processingTime=f"{settings.trigger_s} seconds")
    with session_options(spark, options):
        return writer.option("checkpointLocation", checkpoint).start()


def fan_out(
    stream: DataFrame,
    sinks: Sequence[Sink],
    checkpoint: str,
    settings: StreamSettings,
    prepare: Prepare | None = None,
) -> StreamingQuery:
    """Apply the optional ``prepare`` step to each micro-batch, materialize it once, and write it to each sink in order.

    Writes are not atomic across sinks. After a failure the batch is replayed to all of them, so each must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark disables adaptive execution for stateful streams. Re-enable it so the sinks' joins can handle skew.
        with session_options(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), micro_batch(spark):
            batch_df = materialize(prepare(batch_df, batch_id) if prepare else batch_df)
            for sink in sinks:
                sink(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream.sparkSession, writer, checkpoint, settings)
