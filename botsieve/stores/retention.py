"""Expire old clicks from a history and roll them up into daily totals per IP.

Each expiry first writes its clicks' totals to a new directory, then drops the clicks with a commit that references
that directory. Totals become visible only with this commit, so a click is always in exactly one of the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from botsieve.functions.epoch import SECONDS_PER_DAY, LONG_MIN, floor_div
from botsieve.operators.history import HISTORY_KEY, merge_versions, merge_writes
from botsieve.stores.commits import Commit
from botsieve.stores.history import ClickHistory

_DAY_KEY = ("ip", "epoch_day")
_TOTALS_SCHEMA = "ip STRING, epoch_day BIGINT, clicks BIGINT, bot_clicks BIGINT"


def compute_daily_totals(clicks: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate labelled clicks to ``ip, epoch_day, clicks, bot_clicks``, multiplying the counts by ``sign``."""
    grouped = clicks.groupBy(
        "ip", floor_div("event_time", SECONDS_PER_DAY).alias("epoch_day")
    )
    return grouped.agg(
        (sign * count("*")).alias("clicks"),
        (sign * count_if("is_bot")).alias("bot_clicks"),
    )


def _get_expiry_commits(history: ClickHistory) -> list[Commit]:
    return [commit for commit in history.table.log.commits if commit.kind == "expiry"]


def expire_clicks(
    history: ClickHistory, cutoff: int, feed: DataFrame | None = None
) -> None:
    """Roll up the clicks before epoch second ``cutoff`` into daily totals and drop them. Only their hours are read.

    The cutoff never decreases. If the history is loaded from a change ``feed``, a later batch may have reinserted an
    expired click. The feed identifies these clicks, and their earlier counts are retracted to avoid double counting.

    Files written by an earlier run are not deleted, but are listed in the table's ``obsolete_paths``.
    """
    last_expiry = _get_expiry_commits(history)[-1:]
    cutoff = max([cutoff, *(expiry.horizon for expiry in last_expiry)])
    versions = history.table.read(spans=[(LONG_MIN, cutoff - 1)])
    if versions.isEmpty():
        if last_expiry and last_expiry[0] is history.table.log.commits[-1]:
            # The previous run may have stopped before compacting the directories that straddle its cutoff.
            history.table.compact()
        return
    totals = compute_daily_totals(
        merge_versions(versions.drop("type", "url"), history.policy)
    )
    if last_expiry and feed is not None:
        expired = feed.filter(
            f"batch_id <= {last_expiry[0].batch_id} AND event_time < {last_expiry[0].horizon}"
        )
        reinserted = expired.join(versions, [*HISTORY_KEY], "left_semi").drop(
            "type", "url"
        )
        totals = totals.unionByName(
            compute_daily_totals(merge_writes(reinserted, history.policy), sign=-1)
        )
    attempt_id = uuid.uuid4().hex
    totals.write.parquet(f"{history.path}/totals/{attempt_id}")
    history.table.expire(cutoff, attempt_id)
    history.table.compact()
    history.table.log.release()


def build_retention_report(history: ClickHistory) -> DataFrame:
    """Return ``expired_clicks, expired_bot_clicks, kept_clicks, kept_bot_clicks`` per ``ip, epoch_day``."""
    daily_totals = compute_daily_totals(history.read()).withColumn("fate", lit("kept"))
    if totals_paths := [
        f"{history.path}/totals/{expiry.attempt}"
        for expiry in _get_expiry_commits(history)
    ]:
        expired = history.table.spark.read.schema(_TOTALS_SCHEMA).parquet(*totals_paths)
        daily_totals = daily_totals.unionByName(
            expired.withColumn("fate", lit("expired"))
        )
    agg_exprs = [
        expr(f"sum(if(fate = '{status}', {metric}, 0)) AS {status}_{metric}")
        for status in ("expired", "kept")
        for metric in ("clicks", "bot_clicks")
    ]
    return daily_totals.groupBy(*_DAY_KEY).agg(*agg_exprs)
