"""A Parquet table with atomic, idempotent commits keyed by batch ID, so retried or failed writes are safe.

Each write attempt goes to a new subdirectory of ``data/`` and is visible only once an empty marker with the same name
exists in ``commits/``. Nothing is overwritten, and a batch that is already committed is skipped.
A table supports one writer at a time, and a stream's tables are tied to its checkpoint, which assigns the batch IDs.

Compaction merges the batches into hourly partitions. A running job compacts each hour once, after it is sealed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from botsieve.functions.epoch import SECONDS_PER_HOUR, LONG_MAX, LONG_MIN, floor_div
from botsieve.session import get_current_session
from botsieve.stores.commits import Commit, CommitLog, Part, Span
from botsieve.stores.files import Folder

# Number of its own snapshots a writer retains, so that slow readers can finish reading an older one.
RETAINED_SNAPSHOTS = 100
BATCHES_PER_COMPACTION = 100
# An hour is sealed once a batch is this many seconds past its end. After that, only late data can be added to it.
SEALED_AFTER_S = 1_800
# Files are sorted, so a filter on the leading sort column decodes only the matching Parquet pages.
ROWS_PER_PAGE = 2_000

Merge = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is. This is the identity merge for tables whose batches never write the same key."""
    return rows


class BatchTable:
    """A fixed-schema table under ``path``, with files sorted by ``order``.

    ``time_column``, in epoch seconds, enables time-range pruning on read. ``merge`` combines the rows that different
    batches wrote for the same key, and may be a no-op. When it is set, the table compacts its sealed hours at most
    every ``BATCHES_PER_COMPACTION`` batches, and that many batches later deletes the superseded directories it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str | None = None,
        merge: Merge | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self.log = CommitLog(self._folder)
        self._time_column = time_column
        self._merge = merge
        self._order = order

    @property
    def last_batch_id(self) -> int | None:
        """The highest committed batch ID, or None if the table has no commits."""
        return self.log.commits[-1].batch_id if self.log.commits else None

    @property
    def has_batches(self) -> bool:
        """Whether any numbered batch has been committed. Rewriting a new table does not count."""
        return bool(self.log.commits) and self.last_batch_id >= 0

    def newest(self, before: int | None = None) -> int | None:
        """Return the maximum time column value written to the table, or None if there is none."""
        return max(
            (
                commit.newest
                for commit in self.log.live(before)
                if commit.newest is not None
            ),
            default=None,
        )

    def append(
        self, rows: DataFrame, batch_id: int, expire_before: int | None = None
    ) -> int:
        """Append a batch and expire existing rows older than ``expire_before``. Return the batch's row count."""
        if self._merge and self.has_batches and batch_id > self.last_batch_id:
            self._fold_sealed_hours()
        n_rows = self._write(rows, batch_id, 0, "delta", expire_before)
        if expire_before is not None:
            self.log.release()
        return n_rows

    def replace(self, rows: DataFrame, batch_id: int) -> int:
        """Replace the table's contents with a snapshot as of ``batch_id``. Return the row count."""
        return self._write(rows, batch_id, 0, "snapshot")

    def rewrite(self, rows: DataFrame) -> int:
        """Replace the table's contents as a new revision, without consuming a batch ID."""
        return self._write(rows, *self.log.next_revision(), "snapshot")

    def expire(self, cutoff: int, attempt_id: str) -> None:
        """Expire rows before ``cutoff`` in one commit. Partly expired directories are rewritten at compaction."""
        self.log.add(
            Commit(
                *self.log.next_revision(), "expiry", attempt_id, 0, None, None, cutoff
            )
        )

    def compact(
        self,
        touching: DataFrame | None = None,
        revise: Merge = unchanged,
        until: int | None = None,
    ) -> None:
        """Merge the batches into the hour partitions that they or ``touching`` affect, and apply ``revise`` to those.

        ``until`` must be the start of an hour; rows at or after it are left uncompacted. A table without a time
        column is rewritten in full.
        """
        hours, batches = self.log.layout()
        hours_to_rewrite = {hour for hour, part in hours.items() if part.is_cut}
        if touching is None and not batches and not hours_to_rewrite:
            return
        if not self._time_column:
            self.rewrite(revise(self._merge(self.read())))
            return
        rows = self._read(
            [
                part
                for part in batches
                if until is None or part.oldest is None or part.oldest < until
            ]
        )
        rows = (
            rows
            if until is None
            else rows.filter(f"({self._time_column} >= {until}) IS NOT TRUE")
        )
        if hours:
            times = rows.select(self._time_column)
            times = (
                times
                if touching is None
                else times.unionByName(touching.select(self._time_column))
            )
            affected_hours = (
                times.filter(self._hour().isin(list(hours)))
                .select(self._hour())
                .distinct()
            )
            hours_to_rewrite |= {hour for (hour,) in affected_hours.collect()}
        rows = rows.unionByName(self._read([hours[hour] for hour in hours_to_rewrite]))
        self._write(
            revise(self._merge(rows)), *self.log.next_revision(), "hours", until
        )

    def read(
        self,
        before: int | None = None,
        since: int | None = None,
        spans: Sequence[Span] | None = None,
    ) -> DataFrame:
        """Read committed rows, optionally as they were ``before`` a batch, ``since`` a time or within ``spans``."""
        hours, batches = self.log.layout(before)
        spans = spans if since is None else [(since, LONG_MAX)]
        if spans is None:
            return self._read([*hours.values(), *batches])
        predicates = (
            f"{self._time_column} BETWEEN {max(low, LONG_MIN)} AND {min(high, LONG_MAX)}"
            for low, high in spans
        )
        rows = self._read(
            [part for part in (*hours.values(), *batches) if part.overlaps(spans)]
        )
        return rows.filter(" OR ".join(predicates) or "false")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by ``batch_id``, which must be the latest batch."""
        return self._read(self.log.parts(self.log.find(batch_id, 0)))

    def read_merged(self, before: int | None = None) -> DataFrame:
        """Read with ``merge`` applied where a key may have multiple versions. Fully compacted hours skip the merge."""
        hours, batches = self.log.layout(before)
        spans = [
            (part.oldest, part.newest) for part in batches if part.oldest is not None
        ]
        unmerged = [
            *(
                hours.pop(hour)
                for hour, part in list(hours.items())
                if part.overlaps(spans)
            ),
            *batches,
        ]
        if len(unmerged) < 2:
            return self.read(before)
        return self._merge(self._read(unmerged)).unionByName(
            self._read(list(hours.values()))
        )

    def pending(self, writes: DataFrame, end_batch_id: int) -> DataFrame | None:
        """Return a change feed's uncommitted batches through ``end_batch_id``, or None if the table is up to date."""
        last_id = self.last_batch_id
        if last_id is None:
            return writes.filter(col("batch_id") <= end_batch_id)
        return (
            writes.filter(col("batch_id").between(last_id + 1, end_batch_id))
            if last_id < end_batch_id
            else None
        )

    def obsolete_paths(self) -> list[str]:
        """List markers and directories of superseded or failed writes, safe to delete while no job uses the table."""
        return [self._folder / name for name in self.log.obsolete()]

    def _hour(self) -> Column:
        return coalesce(floor_div(self._time_column, SECONDS_PER_HOUR), lit(0))

    def _fold_sealed_hours(self) -> None:
        """Compact sealed hours when due. Runs just before a new batch, so it never merges data that a replay needs."""
        last_compaction, recent_commits = self.log.since_compaction()
        if len(recent_commits) < BATCHES_PER_COMPACTION:
            return
        self.log.release()
        timed_parts = [part for part in self.log.layout()[1] if part.newest is not None]
        if not self._time_column:
            self.compact()
        elif timed_parts:
            until = (
                (timed_parts[-1].newest - SEALED_AFTER_S)
                // SECONDS_PER_HOUR
                * SECONDS_PER_HOUR
            )
            if any(part.oldest < until for part in timed_parts) and not (
                last_compaction and last_compaction.horizon == until
            ):
                self.compact(until=until)

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        spark = get_current_session(self.spark)
        if not parts:
            null_columns = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
            return spark.sql(f"SELECT {null_columns} WHERE false")
        paths_by_predicate: dict[str, list[str]] = {}
        for part in parts:
            predicate = (
                f"{self._time_column} >= {part.oldest}" if part.is_cut else "true"
            )
            paths_by_predicate.setdefault(predicate, []).append(
                self._folder / part.folder
            )
        scans = (
            spark.read.schema(self.schema).parquet(*paths).filter(predicate)
            for predicate, paths in paths_by_predicate.items()
        )
        return reduce(DataFrame.union, scans)

    def _write(
        self,
        rows: DataFrame,
        batch_id: int,
        revision: int,
        kind: str,
        horizon: int | None = None,
    ) -> int:
        if existing_commit := self.log.find(batch_id, revision):
            return existing_commit.rows
        if self.log.commits and batch_id < self.last_batch_id:
            raise ValueError(
                f"Batch {batch_id} is older than batch {self.last_batch_id} of {self._folder.path}"
            )
        attempt_id = f"{batch_id:010d}-{uuid.uuid4().hex}"
        observation = Observation()
        time_expr = self._time_column or "bigint(NULL)"
        metrics = map(
            expr,
            [
                "count(*) AS rows",
                f"max({time_expr}) AS newest",
                f"min({time_expr}) AS oldest",
            ],
        )
        output = rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        partition_cols = ["hour"] if kind == "hours" else []
        sort_cols = [*partition_cols, *self._order]
        if partition_cols:
            # Range-partition on the full sort key, so a skewed hour is split across many files and stays sorted.
            output = output.withColumn("hour", self._hour()).repartitionByRange(
                *sort_cols
            )
        observed = output.observe(observation, *metrics)
        writer = (
            observed.sortWithinPartitions(*sort_cols) if sort_cols else observed
        ).write.partitionBy(*partition_cols)
        writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            self._folder / f"data/{attempt_id}"
        )
        commit = Commit(
            batch_id, revision, kind, attempt_id, **observation.get, horizon=horizon
        )
        self.log.add(commit)
        self.log.retire_snapshots(RETAINED_SNAPSHOTS)
        return commit.rows
