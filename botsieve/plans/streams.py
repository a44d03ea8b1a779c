"""Jobs that replay a captured table through the streaming jobs and return the stored results.

A replay runs the same code as a live stream, in ``slices`` micro-batches ordered by arrival time. When rerun with the
same ``output``, a job resumes from its checkpoint and processes only the rows added to the table since.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from botsieve.functions.epoch import SECONDS_PER_MINUTE
from botsieve.operators.decoding import WIRE_FIELDS, unwrap_envelope
from botsieve.operators.delivery import RECORD_KEY
from botsieve.operators.joins import skew_join
from botsieve.operators.rules import BurstRule
from botsieve.session import resolve_work_folder
from botsieve.sources.logs import as_click_lines, stream_click_lines
from botsieve.sources.replay import Replay, run_replays, replay_table
from botsieve.sources.tables import read_table
from botsieve.sources.topics import FolderTopic, KafkaTopic
from botsieve.stores.files import Folder, make_temp_name
from botsieve.stores.history import ClickHistory
from botsieve.stores.registry import ENTRY_COLUMNS, BotRegistry
from botsieve.streaming.activity import (
    HotWindowAlerts,
    ListingPeriods,
    MinuteTraffic,
    Visits,
)
from botsieve.streaming.backlog import BacklogDetector
from botsieve.streaming.detector import read_reports, start_detector, start_labelling
from botsieve.streaming.enforcement import BanFilter, ListedClicks
from botsieve.streaming.feed import VerdictFeed
from botsieve.streaming.ingest import LandedClicks, publish_clicks
from botsieve.streaming.runtime import StreamSettings

log = logging.getLogger(__name__)

_LINE_ORIGIN = "line_id BIGINT"
_LABEL_COLUMNS = ("ip", "event_time", "type", "url", "is_bot")


@dataclass(frozen=True)
class Run:
    """The work folder, table replay and stream settings for one job run."""

    folder: str
    replay: Replay
    settings: StreamSettings

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        table: str,
        output: str | None,
        slices: int | None,
    ) -> Run:
        """Create a replay, or resume the existing one in ``output``."""
        folder = resolve_work_folder(spark, output, "stream")
        replay = replay_table(spark, data_dir, table, f"{folder}/{table}", slices)
        return cls(folder, replay, replay.settings())

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the job's offsets and state."""
        return f"{self.folder}/checkpoint"


def _create_detector_stores(
    spark: SparkSession, run: Run, origin: str, ttl_minutes: int
) -> tuple[ClickHistory, BotRegistry]:
    history = ClickHistory(spark, f"{run.folder}/history", origin)
    return history, BotRegistry(
        spark, f"{run.folder}/registry", ttl_minutes * SECONDS_PER_MINUTE
    )


def _detect_from_topic(
    spark: SparkSession, run: Run, ttl_minutes: int
) -> tuple[ClickHistory, BotRegistry]:
    history, registry = _create_detector_stores(
        spark, run, KafkaTopic.origin, ttl_minutes
    )
    run_replays(
        [run.replay],
        [
            start_detector(
                run.replay.stream,
                history,
                registry,
                run.checkpoint,
                settings=run.settings,
            )
        ],
    )
    return history, registry


def _with_is_listed(df: DataFrame, registry: BotRegistry) -> DataFrame:
    listed_ips = registry.read().select("ip", lit(True).alias("is_listed"))
    return skew_join(df, listed_ips, ["ip"], "left").selectExpr(
        *df.columns, "is_listed IS NOT NULL AS is_listed"
    )


def summarise_stores_by_address(
    history: ClickHistory, registry: BotRegistry
) -> DataFrame:
    """Summarise both stores per IP address as ``history_rows``, ``bot_rows`` and ``is_listed``."""
    ip_counts = (
        history.read()
        .groupBy("ip")
        .agg(count("*").alias("history_rows"), count_if("is_bot").alias("bot_rows"))
    )
    return _with_is_listed(ip_counts, registry)


def stream_bot_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Run the streaming detector over the topic and return the resulting click history.

    Each accepted click appears once, with its partition and offset, a stable ``event_id`` and its final ``is_bot``.
    ``output`` also contains the registry and one report per batch.
    """
    history, _ = _detect_from_topic(
        spark, Run.of(spark, data_dir, "click_topic", output, slices), ttl_minutes
    )
    return history.read().select(*RECORD_KEY, "event_id", *_LABEL_COLUMNS)


def stream_bot_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Run the streaming detector over the topic and return the IP addresses still in the registry at the end.

    Returns ``ip, last_bot_activity, expires_at``. Expiry is evaluated at the latest arrival time, not wall-clock time.
    """
    _, registry = _detect_from_topic(
        spark, Run.of(spark, data_dir, "click_topic", output, slices), ttl_minutes
    )
    return registry.read().select(*ENTRY_COLUMNS)


class _FailingRegistry(BotRegistry):
    """A registry whose upserts fail from a given batch onward, crashing the detector between its two writes."""

    MESSAGE = "Restart drill: the registry is unreachable"

    def __init__(
        self, spark: SparkSession, path: str, ttl_s: int, from_batch: int
    ) -> None:
        super().__init__(spark, path, ttl_s)
        self._from_batch = from_batch

    def upsert(self, bots: DataFrame, batch_id: int, as_of: Column) -> None:
        if batch_id >= self._from_batch:
            raise ConnectionError(self.MESSAGE)
        super().upsert(bots, batch_id, as_of)


def stream_detection_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Test recovery: crash the detector between its two writes, restart it, and summarise both stores by IP address.

    The failure is injected halfway, so the restart must restore open windows, retry a batch and process a backlog.
    """
    run = Run.of(spark, data_dir, "click_topic", output, slices)
    history, registry = _create_detector_stores(
        spark, run, KafkaTopic.origin, ttl_minutes
    )
    failure_batch_id = max(len(run.replay.waiting) - 1, 0) // 2
    failing_registry = _FailingRegistry(
        spark, f"{run.folder}/registry", registry.ttl_s, from_batch=failure_batch_id
    )
    try:
        run_replays(
            [run.replay],
            [
                start_detector(
                    run.replay.stream,
                    history,
                    failing_registry,
                    run.checkpoint,
                    settings=run.settings,
                )
            ],
        )
    except StreamingQueryException as exc:
        if failing_registry.MESSAGE not in str(exc):
            raise
        log.info(
            "Stopped after the history took batch %s; restarting",
            history.table.last_batch_id,
        )
    return summarise_stores_by_address(*_detect_from_topic(spark, run, ttl_minutes))


def stream_backlog_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Backfill from an old log: label and store its clicks, measuring lateness against the maximum event time seen.

    Returns every line with an IP and an event time, either ``rejected`` as future or late, or stored with ``is_bot``.
    No line is rejected for its age alone. ``output`` contains the history, the registry and the rejected lines.
    """
    run = Run.of(spark, data_dir, "click_log", output, slices)
    history, registry = _create_detector_stores(spark, run, _LINE_ORIGIN, ttl_minutes)
    detector = BacklogDetector(spark, run.folder, _LINE_ORIGIN)
    run_replays(
        [run.replay],
        [
            detector.start(
                run.replay.stream, history, registry, run.checkpoint, run.settings
            )
        ],
    )
    is_unusable = col("rejected") == "unusable"
    log.info(
        "%d lines have no address or no time",
        detector.rejected().filter(is_unusable).count(),
    )
    clicks = history.read().unionByName(
        detector.rejected().filter(~is_unusable), allowMissingColumns=True
    )
    return clicks.select(
        "line_id", "ip", "event_time", "type", "url", "rejected", "is_bot"
    )


def log_to_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Stream the click log and publish each line to a folder topic under ``output``. Returns the published records.

    Each row has the ``line_id``, the envelope as ``record_value``, and the ``payload`` extracted from it.
    """
    run = Run.of(spark, data_dir, "click_log", output, slices)
    topic = FolderTopic(f"{run.folder}/topic", _LINE_ORIGIN)
    run_replays(
        [run.replay],
        [publish_clicks(run.replay.stream, topic, run.checkpoint, run.settings)],
    )
    return unwrap_envelope(topic.read(spark)).select(
        "line_id", col("record_value").cast("string"), "payload"
    )


def log_to_stores_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Run the full pipeline from log lines through the topic into both stores, and reconcile the row counts.

    Returns each stored click with its ``line_id``, ``is_bot``, and whether its IP address ``is_listed`` at the end.
    """
    run = Run.of(spark, data_dir, "click_log", output, slices)
    topic = FolderTopic(f"{run.folder}/topic", _LINE_ORIGIN)
    history, registry = _create_detector_stores(spark, run, topic.origin, ttl_minutes)
    ingest_query = publish_clicks(
        run.replay.stream, topic, f"{run.folder}/ingest-checkpoint", run.settings
    )
    records = topic.subscribe(spark, run.checkpoint)
    detector_query = start_detector(
        records,
        history,
        registry,
        run.checkpoint,
        settings=run.settings,
        drop_redelivered=False,
    )
    run_replays([run.replay], [ingest_query, detector_query])

    n_lines = read_table(spark, data_dir, "click_log").count()
    n_stored = history.read().count()
    n_rejected = (
        read_reports(spark, run.checkpoint).agg(F.sum("rejected")).first()[0] or 0
    )
    log.info(
        "Of %d lines, %d are stored and %d were rejected", n_lines, n_stored, n_rejected
    )
    if n_lines != n_stored + n_rejected:
        raise RuntimeError(
            f"The log has {n_lines} lines, but {n_stored} are stored and {n_rejected} were rejected"
        )
    return _with_is_listed(history.read().select("line_id", *_LABEL_COLUMNS), registry)


def land_topic_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Ingest the topic into a typed click table with stable IDs, so downstream jobs need not decode it again.

    Returns one row per distinct record, including late and malformed ones. Fields that cannot be parsed are null.
    """
    run = Run.of(spark, data_dir, "click_topic", output, slices)
    landing_table = LandedClicks(spark, f"{run.folder}/clicks", KafkaTopic.origin)
    run_replays(
        [run.replay],
        [landing_table.start(run.replay.stream, run.checkpoint, run.settings)],
    )
    return landing_table.read()


def _export_new_lines(spark: SparkSession, lines: DataFrame, folder: Folder) -> None:
    """Append the lines missing from the log in ``folder``, moving files in only once they are fully written."""
    if folder.names("log"):
        lines = lines.exceptAll(spark.read.text(folder / "log"))
    temp_dir = make_temp_name()
    lines.write.text(folder / temp_dir)
    folder.make("log")
    for name in folder.names(temp_dir):
        folder.rename(f"{temp_dir}/{name}", f"log/{name}")
    folder.remove(temp_dir)


def resend_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Re-ingest the archive: export it as log files, publish them to the topic and load them into a typed table.

    This backfills a new consumer and shows that the pipeline is lossless: it returns the ingested
    ``type, ip, event_time, url``, which match the archive. A rerun sends only rows newly added to the archive.
    """
    folder = Folder(spark, resolve_work_folder(spark, output, "resend"))
    _export_new_lines(
        spark, as_click_lines(read_table(spark, data_dir, "click_archive")), folder
    )
    topic = FolderTopic(folder / "topic")
    ingest_query = publish_clicks(
        stream_click_lines(spark, folder / "log"), topic, folder / "ingest-checkpoint"
    )
    records = topic.subscribe(spark, folder / "checkpoint")
    landing_table = LandedClicks(spark, folder / "clicks", topic.origin)
    run_replays(
        [],
        [
            ingest_query,
            landing_table.start(records, folder / "checkpoint", drop_redelivered=False),
        ],
    )
    return landing_table.read().select(*WIRE_FIELDS)


def stream_burst_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Apply the burst rule to the stream, handling out-of-order clicks and bans that span micro-batches.

    Returns ``event_id, ip, event_time, is_bot``, matching a batch run of the rule over the accepted clicks.
    """
    run = Run.of(spark, data_dir, "click_events", output, slices)
    history = ClickHistory(spark, f"{run.folder}/history")
    run_replays(
        [run.replay],
        [
            start_labelling(
                run.replay.stream, history, run.checkpoint, BurstRule(), run.settings
            )
        ],
    )
    return history.read().select("event_id", "ip", "event_time", "is_bot")


def _replay_into_live_table(
    table_type: type,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    slices: int | None,
) -> DataFrame:
    """Replay the clicks into a live table of ``table_type`` and return its contents."""
    run = Run.of(spark, data_dir, "click_events", output, slices)
    table = table_type(spark, f"{run.folder}/table")
    run_replays(
        [run.replay], [table.start(run.replay.stream, run.checkpoint, run.settings)]
    )
    return table.read()


def stream_hot_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Maintain one alert row for each IP address and window that reaches the click threshold on the stream.

    Returns ``ip, window_start, window_end`` and the final ``click_count``, including windows that are still open.
    """
    return _replay_into_live_table(HotWindowAlerts, spark, data_dir, output, slices)


def stream_verdict_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Publish provisional verdicts for each minute, re-emitting only the clicks in windows that changed.

    Returns the full feed: ``round_start, event_id, ip, event_time, is_bot``. A later update may retract a verdict.
    """
    return _replay_into_live_table(VerdictFeed, spark, data_dir, output, slices)


def stream_traffic_by_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Count clicks, bot clicks and distinct IPs per minute for a dashboard, updating as late clicks change verdicts.

    Returns ``minute_start, click_count, bot_clicks, ip_count, bot_ips``. All counts are exact.
    """
    return _replay_into_live_table(MinuteTraffic, spark, data_dir, output, slices)


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Sessionize the click stream into visits per IP address, and flag the visits with bot activity.

    Returns ``ip, visit_start, visit_end, click_count, has_bot_click``. A gap of over 30 minutes ends a visit.
    """
    return _replay_into_live_table(Visits, spark, data_dir, output, slices)


def stream_listing_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Track when each IP address entered and left the registry, extending the period while bot activity continues.

    Returns ``ip, listed_from, listed_until, bot_clicks``, and whether the period ``is_open`` at the latest arrival.
    """
    return _replay_into_live_table(ListingPeriods, spark, data_dir, output, slices)


def stream_ban_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Check each incoming click against the operators' bans and route it to the passed or the blocked output.

    Returns the union of both outputs, with ``is_blocked`` and ``banned_since``, the start of the earliest matching ban.
    """
    run = Run.of(spark, data_dir, "click_events", output, slices)
    ban_filter = BanFilter(spark, run.folder)
    bans = read_table(spark, data_dir, "ip_bans")
    run_replays(
        [run.replay],
        [ban_filter.start(run.replay.stream, bans, run.checkpoint, run.settings)],
    )
    return ban_filter.read().drop("type", "url")


def stream_clicks_while_listed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Join clicks with the stream of registry writes to find those received while their IP address was listed.

    Returns ``event_id, ip, received_at`` with ``written_at`` and ``last_bot_activity`` of the latest unexpired write.
    Very late rows are joined against the captured tables, so they are not dropped.
    """

    def read_archive(session: SparkSession) -> tuple[DataFrame, DataFrame]:
        return read_table(session, data_dir, "click_events"), read_table(
            session, data_dir, "registry_writes"
        )

    run = Run.of(spark, data_dir, "click_events", output, slices)
    writes_replay = replay_table(
        spark,
        data_dir,
        "registry_writes",
        f"{run.folder}/registry_writes",
        cuts=run.replay.cuts,
    )
    listed_clicks = ListedClicks(
        spark, run.folder, ttl_minutes * SECONDS_PER_MINUTE, read_archive
    )
    run_replays(
        [run.replay, writes_replay],
        [
            listed_clicks.start(
                run.replay.stream, writes_replay.stream, run.checkpoint, run.settings
            )
        ],
    )
    return listed_clicks.read()
