"""Parquet-backed click history: every click with its verdict, keyed by IP, event time and event ID."""

from __future__ import annotations

import json
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from botsieve.operators.history import (
    HISTORY_KEY,
    MergePolicy,
    as_versions,
    merge_versions,
    merge_writes,
)
from botsieve.stores.files import Folder
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.table import BatchTable

HISTORY_SCHEMA = "ip STRING, event_time BIGINT, event_id STRING, type STRING, url STRING, is_bot BOOLEAN"

_LAYOUT_FILE = "history.json"
_PROVENANCE_SCHEMA = "first_batch_id BIGINT, last_batch_id BIGINT, write_count BIGINT"


class HistoryStore(Protocol):
    """The click history interface required by the streaming detector."""

    @property
    def has_batches(self) -> bool:
        """Whether the store has recorded batch IDs, and would therefore skip a new stream's batches that reuse them."""

    def upsert(self, labels: DataFrame, batch_id: int) -> int:
        """Upsert one row per click and return the row count. Idempotent per batch."""

    def clicks_in(self, lookup: LookupKeys) -> DataFrame:
        """Return the stored clicks for the given ``ip, minute`` keys. The result may contain duplicates."""


class ClickHistory:
    """Merge-on-read click history: upserts append a batch, and reads merge the batches since the last compaction.

    ``origin`` is the DDL for extra columns to store, such as a record's partition and offset. ``policy`` controls
    whether a later batch can revert a bot verdict (``"latest"``) or not (``"any"``). Both are fixed when the history
    is created, since compacting with different settings would lose columns or verdicts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin: str = "",
        policy: MergePolicy = "any",
    ) -> None:
        schema = ", ".join(
            ddl for ddl in (HISTORY_SCHEMA, origin, _PROVENANCE_SCHEMA) if ddl
        )
        self.table = BatchTable(
            spark,
            path,
            schema,
            "event_time",
            partial(merge_versions, policy=policy),
            HISTORY_KEY,
        )
        self.path, self.policy = path, policy
        Folder(spark, path).pin(
            _LAYOUT_FILE, json.dumps({"origin": origin, "policy": policy})
        )

    @property
    def has_batches(self) -> bool:
        """Whether any batch has been upserted."""
        return self.table.has_batches

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ClickHistory:
        """Open an existing history with the columns and merge policy it was created with."""
        return cls(
            spark, path, **json.loads(Folder(spark, path).read_text(_LAYOUT_FILE))
        )

    def upsert(self, labels: DataFrame, batch_id: int) -> int:
        """Upsert one row per click and return the row count. Idempotent per batch."""
        return self.table.append(
            as_versions(labels.withColumn("batch_id", lit(batch_id))), batch_id
        )

    def merge(self, labels: DataFrame) -> int:
        """Upsert missing clicks and clicks newly labelled as bots as the next batch. Return the row count."""
        if not self.has_batches:
            return self.upsert(labels, 0)
        stored = self.read().select(*HISTORY_KEY, col("is_bot").alias("_stored"))
        changes = labels.join(stored, [*HISTORY_KEY], "left").filter(
            "_stored IS NULL OR (is_bot AND NOT _stored)"
        )
        return self.upsert(changes, self.table.last_batch_id + 1)

    def apply(self, writes: DataFrame, end_batch_id: int) -> int:
        """Upsert a change feed's pending batches, up to and including ``end_batch_id``, in a single commit."""
        pending = self.table.pending(writes, end_batch_id)
        return (
            0
            if pending is None
            else self.table.append(merge_writes(pending, self.policy), end_batch_id)
        )

    def read(self) -> DataFrame:
        """Return one row per click, with the first and last batch that wrote it and its write count."""
        return self.table.read_merged()

    def clicks_in(self, lookup: LookupKeys) -> DataFrame:
        """Return every stored version of the clicks for the lookup keys, pruning directories by time range."""
        return lookup.select(self.table.read(spans=lookup.spans))

    def compact(self) -> int:
        """Compact to one row per click, partitioned by hour and sorted by key. Return the click count."""
        self.table.compact()
        return self.read().count()

    def amend(self, verdicts: DataFrame) -> None:
        """Overwrite ``is_bot`` for the given keys, regardless of policy. Unaffected hour partitions are left as is."""

        def apply_corrections(clicks: DataFrame) -> DataFrame:
            joined = clicks.join(
                verdicts.selectExpr(*HISTORY_KEY, "is_bot AS _amended"),
                [*HISTORY_KEY],
                "left",
            )
            return joined.withColumn("is_bot", coalesce("_amended", "is_bot"))

        if not verdicts.isEmpty():
            self.table.compact(touching=verdicts, revise=apply_corrections)
