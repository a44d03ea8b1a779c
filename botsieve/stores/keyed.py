"""Result tables maintained incrementally by streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from botsieve.operators.joins import split_by_bitmap_filter
from botsieve.operators.running import merge_activity_spans
from botsieve.session import materialize
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.table import BatchTable

# Each batch reads one directory per batch since the last sweep, and Spark lists up to 32 without launching a job.
BATCHES_PER_SWEEP = 30


class KeyedTable:
    """A table with a unique ``key`` and last-write-wins upserts. A key's time column value must not change."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_column: str | None = None,
    ) -> None:
        self.table = BatchTable(
            spark, path, f"{schema}, batch_id BIGINT", time_column, self._latest, key
        )
        self.key = list(key)
        self.columns = self.table.schema.names[:-1]

    def upsert(self, df: DataFrame, batch_id: int) -> int:
        """Insert or replace rows, which must have distinct keys. Idempotent per batch."""
        return self.table.append(df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self, before: int | None = None, since: int | None = None) -> DataFrame:
        """Return the latest row for each key. See ``BatchTable.read`` for ``before`` and ``since``."""
        if before is None and since is None:
            return self.table.read_merged().select(*self.columns)
        return self._latest(self.table.read(before, since)).select(*self.columns)

    def _latest(self, versions: DataFrame) -> DataFrame:
        values = struct(*(name for name in versions.columns if name not in self.key))
        latest = versions.groupBy(*self.key).agg(
            max_by(values, "batch_id").alias("_values")
        )
        return latest.select(*self.key, "_values.*")


def _with_clock_row(spans: DataFrame, clock: int) -> DataFrame:
    """Add the ``clock`` column and a null-IP sentinel row, so the clock is persisted even when there are no spans."""
    return spans.unionByName(spans.sparkSession.range(0, 1, 1, 1), True).withColumn(
        "clock", lit(clock)
    )


class SpanTable:
    """Activity spans per IP, which later rows can extend or merge.

    Each batch looks up the spans that its rows can merge with and re-sessionizes them. It appends the result, plus
    retractions (negated counts) for the replaced spans, so no other IPs are shuffled or written. Versions are summed
    on read, so superseded spans are never visible.

    Every ``BATCHES_PER_SWEEP`` batches, a sweep compacts the open spans. It moves those that on-time data can no
    longer extend to the settled table, which only needs to be searched for late data.
    """

    COUNTS = ("click_count", "bot_clicks")

    _KEY = ("ip", "first_time", "last_time")
    _SCHEMA = "ip STRING, first_time BIGINT, last_time BIGINT, click_count BIGINT, bot_clicks BIGINT"

    def __init__(self, spark: SparkSession, path: str, max_gap_s: int) -> None:
        self.max_gap_s = max_gap_s
        self._settled = BatchTable(
            spark, f"{path}/settled", self._SCHEMA, "last_time", self._net, ["ip"]
        )
        self._open = BatchTable(
            spark,
            f"{path}/open",
            f"{self._SCHEMA}, clock BIGINT",
            "clock",
            order=["ip"],
        )

    @property
    def clock(self) -> int | None:
        """The latest arrival time seen by any batch, in epoch seconds."""
        return self._open.newest()

    def extend(
        self,
        partial_spans: DataFrame,
        since: int | None,
        batch_id: int,
        clock: int,
        open_s: int,
    ) -> None:
        """Merge in partial spans, none of which may start before epoch second ``since``. Idempotent per batch.

        On-time spans are at most ``open_s`` behind ``clock``. A late batch never moves the clock backwards.
        """
        last_clock = self._open.newest(before=batch_id)
        clock = max(clock, last_clock or clock)
        replaced = partial_spans.limit(0)
        if last_clock is not None and since is not None:
            partial_spans = materialize(partial_spans)
            replaced = materialize(self._near(partial_spans, since, batch_id))
        spans = merge_activity_spans(
            partial_spans.unionByName(replaced), self.max_gap_s, self.COUNTS
        )
        changes = spans.unionByName(
            replaced.withColumns({name: -col(name) for name in self.COUNTS})
        )
        if (batch_id + 1) % BATCHES_PER_SWEEP:
            self._open.append(_with_clock_row(changes, clock), batch_id)
        else:
            self._sweep(changes, batch_id, clock, open_s)

    def read(self) -> DataFrame:
        """Return ``ip, first_time, last_time, click_count, bot_clicks`` as of the last committed batch."""
        last_batch_id = self._open.last_batch_id
        unsettled = self._unsettled()
        settled = self._settled.read_merged(
            before=0 if last_batch_id is None else last_batch_id + 1
        )
        candidates, unaffected = split_by_bitmap_filter(settled, unsettled, self._KEY)
        return self._standing(
            self._net(unsettled.unionByName(candidates)).unionByName(unaffected)
        )

    def _sweep(
        self, changes: DataFrame, batch_id: int, clock: int, open_s: int
    ) -> None:
        # Files replaced by the previous sweep are deleted only now, to give slow readers time to finish.
        self._open.log.release()
        versions = materialize(
            self._standing(self._net(changes.unionByName(self._unsettled(batch_id))))
        )
        is_settled = col("last_time") + self.max_gap_s < clock - open_s
        self._settled.append(versions.filter(is_settled), batch_id)
        self._open.replace(
            _with_clock_row(versions.filter(~is_settled), clock), batch_id
        )

    def _unsettled(self, before: int | None = None) -> DataFrame:
        return self._open.read(before).filter("ip IS NOT NULL").drop("clock")

    def _near(self, partial_spans: DataFrame, since: int, batch_id: int) -> DataFrame:
        """Return spans from earlier batches within ``max_gap_s`` of the time range of their IP's partial spans."""
        bounds = partial_spans.groupBy("ip").agg(
            (F.min("first_time") - self.max_gap_s).alias("low"),
            (F.max("last_time") + self.max_gap_s).alias("high"),
        )
        min_time = since - self.max_gap_s
        unsettled = self._unsettled(batch_id).filter(col("last_time") >= min_time)
        versions = LookupKeys.of(bounds.select("ip")).select(
            unsettled.unionByName(self._settled.read(batch_id, min_time))
        )
        overlapping = bounds.join(versions, "ip").filter(
            "last_time >= low AND first_time <= high"
        )
        return self._standing(self._net(overlapping))

    def _net(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )

    def _standing(self, spans: DataFrame) -> DataFrame:
        """Filter out fully retracted spans, whose net counts are all zero."""
        return spans.filter(" OR ".join(f"{name} != 0" for name in self.COUNTS))
