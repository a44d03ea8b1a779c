"""Cassandra click history and Redis bot registry, backed by their open-source Spark connectors.

The connector packages must be on the cluster's classpath. The caller supplies hosts and credentials as connector
options; there are no defaults for them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, unix_micros

from botsieve.functions.epoch import MICROS_PER_SECOND, SECONDS_PER_MINUTE, floor_div
from botsieve.session import cached
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.registry import BotRegistry

# History table DDL. Including the minute in the partition key spreads out hot IPs and keeps the key non-empty.
CASSANDRA_TABLE = """
CREATE TABLE {keyspace}.{table} (
    ip text, minute bigint, event_time bigint, event_id uuid, type text, url text, is_bot boolean,
    PRIMARY KEY ((ip, minute), event_time, event_id)
) WITH CLUSTERING ORDER BY (event_time ASC)
"""

_HISTORY_FIELDS = ("ip", "event_time", "event_id", "type", "url", "is_bot")


@dataclass(frozen=True)
class CassandraHistory:
    """Click history in a table with the ``CASSANDRA_TABLE`` schema, where every insert is an upsert.

    The detector only writes a click's merged verdict, so Cassandra's last-write-wins semantics lose no data.
    """

    spark: SparkSession
    keyspace: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    source: str = "org.apache.spark.sql.cassandra"

    has_batches = False

    def _options(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.table, **self.options}

    def upsert(self, labels: DataFrame, batch_id: int) -> int:
        """Write one row per click and return the row count."""
        with cached(
            labels.select(
                *_HISTORY_FIELDS,
                floor_div("event_time", SECONDS_PER_MINUTE).alias("minute"),
            )
        ) as df:
            df.write.format(self.source).options(**self._options()).mode(
                "append"
            ).save()
            return df.count()

    def clicks_in(self, lookup: LookupKeys) -> DataFrame:
        """Return the stored clicks for the given ``ip, minute`` keys.

        The join is on the partition key. With the connector's Catalyst extensions and ``directJoinSetting=on`` it
        runs as one lookup per key instead of a full table scan.
        """
        stored = (
            self.spark.read.format(self.source)
            .options(directJoinSetting="on", **self._options())
            .load()
        )
        return lookup.keys.join(stored, ["ip", "minute"]).select(*_HISTORY_FIELDS)


@dataclass(frozen=True)
class RedisRegistry:
    """A ``BotRegistry`` whose changed entries are also published to Redis, as hashes under ``<table>:<ip>``.

    The connector accepts one TTL per write, so entries are grouped by remaining TTL, rounded up to a multiple of
    ``ttl_step_s``. Redis therefore expires each key at most one step after the ``expires_at`` in its hash.
    """

    entries: BotRegistry
    table: str = "bots"
    options: Mapping[str, str] = field(default_factory=dict)
    ttl_step_s: int = 120
    source: str = "org.apache.spark.sql.redis"

    @property
    def ttl_s(self) -> int:
        """The entry TTL in seconds."""
        return self.entries.ttl_s

    @property
    def has_batches(self) -> bool:
        """Whether any batch has been upserted."""
        return self.entries.has_batches

    def upsert(self, bots: DataFrame, batch_id: int, as_of: Column) -> None:
        """Upsert the batch into the registry, then publish the changed entries to Redis."""
        self.entries.upsert(bots, batch_id, as_of)
        remaining_s = (
            unix_micros("expires_at") - unix_micros(as_of)
        ) / MICROS_PER_SECOND
        ttl_bucket = ceil(remaining_s / self.ttl_step_s) * self.ttl_step_s
        with cached(
            self.entries.read().filter(col("batch_id") == batch_id).drop("batch_id")
        ) as changed:
            for (ttl_s,) in (
                changed.filter(remaining_s > 0).select(ttl_bucket).distinct().collect()
            ):
                write_options = {
                    "table": self.table,
                    "key.column": "ip",
                    "ttl": str(ttl_s),
                    **self.options,
                }
                changed.filter(ttl_bucket == ttl_s).write.format(self.source).options(
                    **write_options
                ).mode("append").save()
