"""Parquet-backed bot registry with one expiring entry per IP."""

from __future__ import annotations

import json
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, struct

from botsieve.functions.epoch import add_seconds
from botsieve.operators.registry import TTL_S, active_bots
from botsieve.stores.files import Folder
from botsieve.stores.table import BatchTable

Expiry = Literal["event", "write"]

ENTRY_COLUMNS = ("ip", "last_bot_activity", "expires_at")

_CONFIG_FILE = "registry.json"
_SCHEMA = (
    "ip STRING, last_bot_activity TIMESTAMP, expires_at TIMESTAMP, batch_id BIGINT"
)

# Per expiry mode: the column that the TTL starts from, and the ordering that resolves conflicting entries.
_TTL_START_COLUMN = {"event": "last_bot_activity", "write": "written_at"}
_PRECEDENCE = {
    "event": ("last_bot_activity", "batch_id", "expires_at"),
    "write": ("batch_id", "expires_at", "last_bot_activity"),
}


class RegistryStore(Protocol):
    """The bot registry interface required by the streaming detector."""

    ttl_s: int

    @property
    def has_batches(self) -> bool:
        """Whether the store has recorded batch IDs, and would therefore skip a new stream's batches that reuse them."""

    def upsert(self, bots: DataFrame, batch_id: int, as_of: Column) -> None:
        """Upsert ``ip, last_bot_activity`` rows at time ``as_of``. Idempotent per batch."""


class BotRegistry:
    """A registry that is rewritten on each upsert, which is cheap because it holds only recently active bots.

    With ``expiry="event"`` an entry expires ``ttl_s`` after the latest bot click, and its expiry never decreases. With
    ``expiry="write"`` it behaves like a cache: the last write wins and expires ``ttl_s`` after the write time. Both
    settings are fixed at creation, since expired entries are already deleted and stored ones have a computed expiry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ttl_s: int = TTL_S,
        expiry: Expiry = "event",
    ) -> None:
        if expiry not in _TTL_START_COLUMN or ttl_s < 1:
            raise ValueError(
                f"Unknown expiry {expiry!r} or a lifetime that is not positive: {ttl_s}"
            )
        self.table = BatchTable(spark, path, _SCHEMA)
        self.ttl_s = ttl_s
        self.expiry = expiry
        Folder(spark, path).pin(
            _CONFIG_FILE, json.dumps({"ttl_s": ttl_s, "expiry": expiry})
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BotRegistry:
        """Open an existing registry with the settings it was created with."""
        return cls(
            spark, path, **json.loads(Folder(spark, path).read_text(_CONFIG_FILE))
        )

    @property
    def has_batches(self) -> bool:
        """Whether any batch has been upserted."""
        return self.table.has_batches

    def upsert(self, bots: DataFrame, batch_id: int, as_of: Column) -> None:
        """Upsert ``ip, last_bot_activity`` rows at time ``as_of``, and evict the entries that have expired by then."""
        self.apply(
            bots.withColumns({"batch_id": lit(batch_id), "written_at": as_of}),
            batch_id,
            as_of,
        )

    def apply(
        self, writes: DataFrame, end_batch_id: int, as_of: Column | None = None
    ) -> None:
        """Upsert a change feed's pending batches through ``end_batch_id``. Without ``as_of``, nothing is evicted."""
        pending = self.table.pending(writes, end_batch_id)
        if pending is None:
            return
        entries = pending.withColumn(
            "expires_at", add_seconds(_TTL_START_COLUMN[self.expiry], self.ttl_s)
        )
        merged = (
            entries.select(*self.table.schema.names)
            .unionByName(self.read())
            .groupBy("ip")
            .agg(F.max(struct(*_PRECEDENCE[self.expiry])).alias("winner"))
            .select("ip", "winner.*")
        )
        self.table.replace(
            merged if as_of is None else active_bots(merged, as_of), end_batch_id
        )

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the registry with the given ``ip, last_bot_activity, expires_at`` rows."""
        self.table.rewrite(
            entries.withColumn("batch_id", lit(self.table.last_batch_id))
        )

    def read(self) -> DataFrame:
        """Return the stored entries, each with the ID of the batch that wrote it."""
        return self.table.read()

    def active(self, as_of: Column | None = None) -> DataFrame:
        """Return the entries active at ``as_of`` (default: now), excluding any that expired since the last upsert."""
        return active_bots(
            self.read(), current_timestamp() if as_of is None else as_of
        ).select(*ENTRY_COLUMNS)
