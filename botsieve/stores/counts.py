"""State store for a streaming job's running click counts per IP and second."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.epoch import LONG_MIN, SECONDS_PER_MINUTE
from botsieve.operators.timeline import SECOND_KEY, count_clicks_per_second
from botsieve.stores.files import Folder
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.table import BatchTable


def aggregate_arrivals(clicks: DataFrame) -> DataFrame:
    """Aggregate to ``ip, event_time, clicks, first_arrival, last_arrival``. ``arrived`` is in epoch microseconds."""
    return count_clicks_per_second(
        clicks,
        F.min("arrived").alias("first_arrival"),
        F.max("arrived").alias("last_arrival"),
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SECOND_KEY).agg(
        F.sum("clicks").alias("clicks"), F.max("last_arrival").alias("last_arrival")
    )


class ClickCounts:
    """Click counts stored under a job's ``checkpoint``. Each batch appends a delta: one narrow row per IP and second."""

    _SCHEMA = "ip STRING, event_time BIGINT, clicks BIGINT, last_arrival BIGINT"

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.table = BatchTable(
            spark,
            f"{checkpoint}/counts",
            self._SCHEMA,
            "event_time",
            _merge_counts,
            SECOND_KEY,
        )
        self._checkpoint = Folder(spark, checkpoint)

    @property
    def complete_from(self) -> int:
        """The earliest epoch second whose counts have not expired."""
        return max(
            (
                commit.horizon
                for commit in self.table.log.commits
                if commit.kind == "expiry"
            ),
            default=LONG_MIN,
        )

    def pin_sight(self, before: int, after: int) -> None:
        """Persist the rule's lookback and lookahead on first use, and raise if the job resumes with different ones."""
        self._checkpoint.pin(
            "sight", f"counts for a rule that sees {before} s back, {after} s ahead"
        )

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's counts and return them. A replayed batch returns the counts from its first attempt."""
        self.table.append(counts, batch_id)
        return self.table.read_batch(batch_id)

    def read(self, lookup: LookupKeys, before: int) -> DataFrame:
        """Read the lookup keys' counts prior to batch ``before``. Each IP and second has up to one row per batch."""
        return lookup.select(self.table.read(before, spans=lookup.spans))

    def expire(self, cutoff: int) -> None:
        """Expire a stopped job's counts that are not needed to label clicks from epoch second ``cutoff`` onward.

        Labelling uses whole minutes plus the rule's lookback and lookahead, so that range is retained, along with
        everything needed to replay an uncommitted batch. No files are rewritten or deleted: fully expired directories
        are listed in the table's ``obsolete_paths``.
        """
        if not self.table.has_batches:
            return
        last_commit = self.table.log.find(self.table.last_batch_id, 0)
        if last_commit.rows and not self._checkpoint.exists(
            f"commits/{last_commit.batch_id}"
        ):
            cutoff = min(cutoff, last_commit.oldest)
        lookback_s, lookahead_s = map(
            int, re.findall(r"\d+", self._checkpoint.read_text("sight"))
        )
        retain_from = (
            cutoff - lookahead_s
        ) // SECONDS_PER_MINUTE * SECONDS_PER_MINUTE - lookback_s
        if retain_from > self.complete_from:
            self.table.expire(retain_from, uuid.uuid4().hex)
