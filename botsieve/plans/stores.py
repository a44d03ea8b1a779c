"""Jobs that load, repair and audit the click history and the bot registry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from botsieve.functions.epoch import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from botsieve.operators import history as history_ops
from botsieve.operators import registry as registry_ops
from botsieve.operators.decoding import LATENESS_S
from botsieve.operators.history import HISTORY_KEY, PROVENANCE_COLUMNS
from botsieve.session import truncate_lineage, resolve_work_folder
from botsieve.sources.tables import latest_arrival, read_clicks, read_table
from botsieve.stores.history import ClickHistory
from botsieve.stores.registry import ENTRY_COLUMNS, BotRegistry
from botsieve.stores.retention import expire_clicks, build_retention_report

log = logging.getLogger(__name__)


def _get_batch_range_ends(writes: DataFrame, instalments: int) -> list[int]:
    """Split the batch IDs into at most ``instalments`` consecutive ranges and return the last ID of each."""
    min_id, max_id = writes.agg(F.min("batch_id"), F.max("batch_id")).first()
    if min_id is None:
        return []
    return sorted(
        {
            min_id + (max_id - min_id) * i // instalments
            for i in range(1, instalments + 1)
        }
    )


def _load_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    policy: history_ops.MergePolicy,
    instalments: int,
) -> ClickHistory:
    writes = read_table(spark, data_dir, "history_writes")
    history = ClickHistory(
        spark, resolve_work_folder(spark, output, "history"), policy=policy
    )
    for end_batch_id in _get_batch_range_ends(writes, instalments):
        history.apply(writes, end_batch_id)
    return history


def history_upsert_last_write(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Upsert the history writes by key with last-write-wins semantics. A rerun applies only newer batches.

    Returns the stored row for each click with the ``batch_id`` that wrote it. The writes are applied in
    ``instalments`` batch ranges; the number of ranges does not affect the result.
    """
    stored_clicks = _load_history(spark, data_dir, output, "latest", instalments).read()
    return stored_clicks.select(
        *HISTORY_KEY, "type", "url", "is_bot", col("last_batch_id").alias("batch_id")
    )


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Compact the history writes into one row per click, organised by hour and key, preserving any bot verdict.

    Returns each click with its ``first_batch_id``, ``last_batch_id`` and ``write_count``. An interrupted run can
    safely be retried with the same ``output``.
    """
    history = _load_history(spark, data_dir, output, "any", instalments)
    log.info("Compacted the history to %d clicks", history.compact())
    return history.read()


def history_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    history: str | None = None,
    retention_s: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Delete clicks older than the retention period, keeping daily click and bot click totals for each IP.

    Age is measured from the latest history write. The job uses the store at the ``history`` path if given, and
    otherwise builds one from the history writes. Returns ``ip, epoch_day`` with the expired and retained counts of
    clicks and bot clicks.
    """
    writes = read_table(spark, data_dir, "history_writes")
    store = (
        ClickHistory.open(spark, history)
        if history
        else _load_history(spark, data_dir, output, "latest", 1)
    )
    last_write_s = writes.agg(unix_seconds(F.max("written_at"))).first()[0]
    if last_write_s is not None:
        expire_clicks(
            store, last_write_s - retention_s, feed=None if history else writes
        )
    return build_retention_report(store)


def history_verdict_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks whose bot verdict was overwritten by a non-bot verdict, a drawback of last-write-wins upserts.

    Returns each affected click's key, ``demotions``, ``promotions``, ``first_demoted_batch`` and ``final_is_bot``.
    """
    return history_ops.find_verdict_flips(read_table(spark, data_dir, "history_writes"))


def history_backfill_relabel(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recompute verdicts from the stored clicks, update the incorrect ones and return the corrections.

    Each correction has the click's key, ``stored_is_bot`` and the corrected ``is_bot``. The job is idempotent: a rerun
    with the same ``output`` returns no corrections.
    """
    history = _load_history(spark, data_dir, output, "latest", instalments=1)
    corrections = truncate_lineage(
        history_ops.compute_verdict_corrections(
            history.read().drop(*PROVENANCE_COLUMNS)
        )
    )
    history.amend(corrections)
    return corrections.select(*HISTORY_KEY, "stored_is_bot", "is_bot")


def late_click_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Store the on-time clicks, then merge in those outside the lateness tolerance and the verdicts they change.

    Returns the merged corrections: each click with ``is_bot`` and its previous verdict ``was_bot``, which is null if
    the click was not stored before. A rerun writes only the clicks and verdicts missing from the history.
    """
    labelled = history_ops.label_with_and_without_late(
        read_clicks(spark, data_dir), lateness_s=lateness_s
    )
    was_bot = col("was_bot")
    corrections = truncate_lineage(labelled.filter(~was_bot.eqNullSafe(col("is_bot"))))
    history = ClickHistory(spark, resolve_work_folder(spark, output, "history"))
    history.merge(labelled.filter(was_bot.isNotNull()).withColumn("is_bot", was_bot))
    log.info("Merged %d corrections", history.merge(corrections))
    return corrections.select("event_id", "ip", "event_time", "was_bot", "is_bot")


def history_lookup_for_registry(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Fetch the most recent stored clicks for each IP in the registry, up to its last bot activity.

    Returns up to ``limit`` clicks per IP, ranked newest first by ``recency_rank``, each with its URL and stored
    verdict.
    """
    history = history_ops.merge_writes(
        read_table(spark, data_dir, "history_writes").drop("type"), "latest"
    )
    recent = history_ops.get_recent_clicks_for_registry(
        history, read_table(spark, data_dir, "registry_writes"), limit
    )
    return recent.select(
        "ip", "recency_rank", "event_time", "event_id", "url", "is_bot"
    )


def sink_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total and distinct row counts written to each store per batch.

    Returns ``batch_id, history_rows, history_clicks, history_bot_clicks, registry_rows, registry_ips``.
    """
    return history_ops.sink_row_counts(
        read_table(spark, data_dir, "history_writes"),
        read_table(spark, data_dir, "registry_writes"),
    )


def store_consistency_audit(
    spark: SparkSession, data_dir: str, *, ttl_minutes: int = 10
) -> DataFrame:
    """Find batches whose bot clicks were written to the history but not the registry; the dual write is not atomic.

    Returns ``batch_id, ip, expected_time, registry_time`` and ``problem``, which is ``missing`` for an absent registry
    entry or ``behind`` for a stale one.
    """
    return history_ops.audit_store_consistency(
        read_table(spark, data_dir, "history_writes"),
        read_table(spark, data_dir, "registry_writes"),
        ttl_minutes * SECONDS_PER_MINUTE,
    )


def active_bots(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Publish the IP blocklist as of the latest write. Each entry expires ``ttl_minutes`` after its last bot click.

    Returns the stored ``ip, last_bot_activity, expires_at``. A stale write never overwrites more recent activity.
    """
    writes = read_table(spark, data_dir, "registry_writes")
    registry = BotRegistry(
        spark,
        resolve_work_folder(spark, output, "registry"),
        ttl_minutes * SECONDS_PER_MINUTE,
    )
    for end_batch_id in _get_batch_range_ends(writes, 1):
        registry.apply(
            writes,
            end_batch_id,
            as_of=latest_arrival(spark, data_dir, "registry_writes"),
        )
    return registry.read().select(*ENTRY_COLUMNS)


def registry_upsert_write_ttl(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_minutes: int = 10,
    instalments: int = 2,
) -> DataFrame:
    """Upsert the registry writes with cache semantics: last write wins, and the TTL starts at write time.

    Returns ``ip, last_bot_activity, batch_id, expires_at`` for all entries, plus ``is_active`` as of the latest
    write.
    """
    writes = read_table(spark, data_dir, "registry_writes")
    registry = BotRegistry(
        spark,
        resolve_work_folder(spark, output, "registry"),
        ttl_minutes * SECONDS_PER_MINUTE,
        expiry="write",
    )
    for end_batch_id in _get_batch_range_ends(writes, instalments):
        registry.apply(writes, end_batch_id)
    is_active = col("expires_at") > latest_arrival(spark, data_dir, "registry_writes")
    return registry.read().select(
        "ip",
        "last_bot_activity",
        "batch_id",
        "expires_at",
        is_active.alias("is_active"),
    )


def registry_rebuild_from_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_minutes: int = 10,
) -> DataFrame:
    """Rebuild a lost registry from the stored clicks as of their latest arrival time, replacing all entries.

    Returns ``ip, last_bot_activity, expires_at, recent_bot_clicks``. Only the last few minutes of clicks are read.
    """
    registry = BotRegistry(
        spark,
        resolve_work_folder(spark, output, "registry"),
        ttl_minutes * SECONDS_PER_MINUTE,
    )
    as_of = latest_arrival(spark, data_dir, "click_events")
    entries = truncate_lineage(
        registry_ops.rebuild_registry(
            read_clicks(spark, data_dir), as_of, registry.ttl_s
        )
    )
    registry.replace(entries)
    return entries


def registry_overstay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far write-time expiry extends each IP's TTL past activity-time expiry, and count stale writes.

    Returns ``ip, write_count, max_overstay_seconds, backward_writes``. Writes within the same batch are not compared.
    """
    return registry_ops.audit_ttl_overrun(
        read_table(spark, data_dir, "registry_writes")
    )


def registry_size_by_minute(
    spark: SparkSession, data_dir: str, *, ttl_minutes: int = 10
) -> DataFrame:
    """Count the IPs in the registry at each minute, for cache sizing.

    Returns ``minute_start, listed_ips, newly_listed`` for every minute with at least one unexpired entry. The TTL
    starts at write time.
    """
    return registry_ops.count_entries_by_minute(
        read_table(spark, data_dir, "registry_writes"), ttl_minutes
    )
