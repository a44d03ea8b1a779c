"""A feed of provisional verdicts that re-emits a click whenever one of its windows changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.epoch import SECONDS_PER_MINUTE, floor_to_multiple
from botsieve.operators.decoding import is_valid_click
from botsieve.operators.rules import WindowRule
from botsieve.operators.updates import verdict_updates
from botsieve.operators.windows import resolve_click_labels
from botsieve.session import materialize, session_options, estimate_task_count
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.table import BatchTable
from botsieve.streaming.runtime import StreamSettings, fan_out

_CLICK_COLUMNS = ("event_id", "ip", "event_time")


def _merge_updates(updates: DataFrame) -> DataFrame:
    """Merge updates into one row per click and round, even if the round spans several batches."""
    repartitioned = updates.repartition(
        estimate_task_count(updates.sparkSession, updates.count()),
        "round_start",
        *_CLICK_COLUMNS,
    )
    merged = resolve_click_labels(repartitioned.drop("is_first"))
    return merged.withColumn("is_first", col("round_start") == col("arrival_round"))


def _shuffle_options(members: DataFrame) -> dict[str, str]:
    """Return Spark settings that give a large batch more tasks, not larger ones, as each task sorts three times."""
    spark = members.sparkSession
    n_tasks = estimate_task_count(spark, members.count())
    if n_tasks == spark.sparkContext.defaultParallelism:
        return {}
    return {
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


class VerdictFeed:
    """The feed table and its query. Updates are emitted in ``round_s``-second arrival rounds, regardless of batching.

    A window's clicks are not held in Spark's state store, where a high-volume IP would make one row grow without bound.
    The feed table holds each click from its first update onwards, and a batch looks up only the IPs and minutes whose
    windows it changes. A lagging batch also backfills the later rounds that its clicks belong to.
    """

    _SCHEMA = (
        "round_start BIGINT, event_id STRING, ip STRING, event_time BIGINT, is_bot BOOLEAN,"
        " arrival_round BIGINT, is_first BOOLEAN"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        round_s: int = SECONDS_PER_MINUTE,
        rule: WindowRule = WindowRule(),
    ) -> None:
        self._table = BatchTable(
            spark,
            path,
            self._SCHEMA,
            "event_time",
            _merge_updates,
            ["ip", "event_time"],
        )
        self._round_s = round_s
        self._rule = rule

    def start(
        self,
        events: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the query on a stream of decoded clicks with ``received_at``."""
        clicks = events.filter(
            is_valid_click("received_at", settings.lateness_s)
        ).select(
            *_CLICK_COLUMNS,
            floor_to_multiple(unix_seconds("received_at"), self._round_s).alias(
                "arrival_round"
            ),
        )
        return fan_out(clicks, [self._write], checkpoint, settings)

    def _write(self, clicks: DataFrame, batch_id: int) -> None:
        affected_keys = LookupKeys.around(clicks, self._rule.before, self._rule.after)
        if not affected_keys:
            return
        prior_updates = self._table.read(before=batch_id, spans=affected_keys.spans)
        prior_clicks = materialize(
            affected_keys.select(
                prior_updates.filter("is_first").select(*clicks.columns)
            )
        )
        members = clicks.withColumn("is_new", lit(True)).unionByName(
            prior_clicks.withColumn("is_new", lit(False))
        )
        is_first = col("is_new") & (col("round_start") == col("arrival_round"))
        with session_options(members.sparkSession, _shuffle_options(members)):
            self._table.append(
                verdict_updates(members, self._rule).withColumn("is_first", is_first),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return ``round_start, event_id, ip, event_time, is_bot``, merging rounds that were split across batches."""
        return self._table.read_merged().select(
            "round_start", *_CLICK_COLUMNS, "is_bot"
        )
