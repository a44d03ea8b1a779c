"""Replay a captured table as a stream, in arrival order.

The table is range-partitioned into slices by arrival time. Slices are then moved, one at a time, into a folder that
Spark's file source watches, and each becomes one micro-batch. If the folder holds an earlier replay, it is resumed
and any new table rows are staged as additional slices, so the replay stays in sync with the job that reads it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from botsieve.session import session_options
from botsieve.sources.tables import ARRIVAL_COLUMNS, read_table, table_path
from botsieve.stores.files import Folder, make_temp_name
from botsieve.streaming.runtime import StreamSettings

MIN_SLICES = 3

# Sizes refer to Parquet files on disk; the data is several times larger in memory.
_BYTES_PER_SLICE = 32 << 30
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_PER_TASK = 16 << 20
_MAX_FILES_PER_TASK = 16
# With one concurrent writer per slice, a task does not need to buffer its rows and sort them by slice.
_UNSORTED_WRITE_OPTIONS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_FILES_PER_TASK + 2)
}


def _task_count_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Return a task count of one per core: more if tasks would be too large, fewer if startup cost would dominate."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return max(2, parallelism, size_bytes // _MAX_BYTES_PER_TASK)


def compute_slice_boundaries(df: DataFrame, arrival_col: str, slices: int) -> list[int]:
    """Return the arrival times, in epoch microseconds, that split ``df`` into about ``slices`` equal-sized slices."""
    if slices < 2:
        return []
    quantiles = [index / slices for index in range(1, slices)]
    cuts = df.select(
        percentile_approx(unix_micros(arrival_col), quantiles, max(100, 10 * slices))
    ).first()[0]
    return sorted(set(cuts or []))


def _with_slice(df: DataFrame, arrival_col: str, cuts: Sequence[int]) -> DataFrame:
    """Add a ``slice`` column: the number of ``cuts`` before the row's arrival time, found by binary search."""
    if not cuts:
        return df.withColumn("slice", lit(0))
    splits = [-math.inf, *(float(cut + 1) for cut in cuts), math.inf]
    bucketizer = Bucketizer(
        splits=sorted(set(splits)), inputCol="_micros", outputCol="_slice"
    )
    sliced_df = bucketizer.transform(df.withColumn("_micros", unix_micros(arrival_col)))
    sliced_df = sliced_df.selectExpr(*df.columns, "int(_slice) AS slice")
    # Rebalance to avoid small files: if the table is not sorted by arrival time, every task would write to every slice.
    return (
        sliced_df.hint("rebalance", "slice")
        if len(cuts) > _MAX_FILES_PER_TASK
        else sliced_df
    )


def _find_unstaged_rows(
    df: DataFrame, staged_df: DataFrame, arrival_col: str
) -> DataFrame:
    """Return the rows of an append-only table not yet staged. Full rows are compared only if some are out of order."""
    n_staged, max_arrival_micros = staged_df.agg(
        count("*"), unix_micros(F.max(arrival_col))
    ).first()
    is_later = col(arrival_col) > timestamp_micros(lit(max_arrival_micros))
    earlier_df = df.filter(~is_later)
    n_earlier = earlier_df.count()
    if n_earlier < n_staged:
        raise ValueError(
            f"The table has lost rows since {n_staged} of them were replayed; use a new output folder"
        )
    return (
        df.filter(is_later)
        if n_earlier == n_staged
        else df.filter(is_later).union(earlier_df.exceptAll(staged_df))
    )


class Replay:
    """Expose ``df`` as a ``stream`` whose micro-batches end at ``cuts`` in the timestamp column ``arrival_col``."""

    def __init__(
        self, df: DataFrame, arrival_col: str, path: str, cuts: Sequence[int]
    ) -> None:
        self.cuts = list(cuts)
        self._folder = Folder(df.sparkSession, path)
        self._stage(df, arrival_col)
        self.waiting = sorted(
            int(name.removeprefix("slice=")) for name in self._folder.names("waiting")
        )
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(
            self._folder / "released/*"
        )

    def _stage(self, df: DataFrame, arrival_col: str) -> None:
        """Stage new rows as slices, in order. If interrupted, the next run picks up the remaining rows."""
        folder, staged_paths = self._folder, {}
        for subdir in ("waiting", "released", "played"):
            folder.make(subdir)
            staged_paths |= {
                int(name.removeprefix("slice=")): folder / f"{subdir}/{name}"
                for name in folder.names(subdir)
            }
        if staged_paths:
            df = _find_unstaged_rows(
                df,
                df.sparkSession.read.schema(df.schema).parquet(*staged_paths.values()),
                arrival_col,
            )
        temp_dir = make_temp_name()
        first_slice_id = max(staged_paths, default=-1) + 1
        with session_options(df.sparkSession, _UNSORTED_WRITE_OPTIONS):
            _with_slice(df, arrival_col, self.cuts).write.partitionBy("slice").parquet(
                folder / temp_dir
            )
        for slice_id in sorted(
            int(name.removeprefix("slice=")) for name in folder.names(temp_dir)
        ):
            folder.rename(
                f"{temp_dir}/slice={slice_id}",
                f"waiting/slice={first_slice_id + slice_id}",
            )
        folder.remove(temp_dir)

    def settings(self) -> StreamSettings:
        """Return default stream settings, with the state partition count scaled to the slice size."""
        slice_bytes = self._folder.size() // (len(self.cuts) + 1)
        return StreamSettings(
            state_partitions=_task_count_for_bytes(
                self.stream.sparkSession, slice_bytes
            )
        )

    def release(self, slice_id: int) -> None:
        """Move a slice into the stream's source folder, if it is still pending."""
        if slice_id in self.waiting:
            self._folder.rename(f"waiting/slice={slice_id}", f"released/{slice_id}")
            self.waiting.remove(slice_id)

    def set_played_aside(self) -> None:
        """Archive all processed slices except the latest, so the file source does not list them again."""
        for name in sorted(self._folder.names("released"), key=int)[:-1]:
            self._folder.rename(f"released/{name}", f"played/{name}")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str,
    slices: int | None = None,
    cuts: Sequence[int] | None = None,
) -> Replay:
    """Create a replay of a captured table. Defaults to three slices, or more if the table is large."""
    df = read_table(spark, data_dir, name)
    arrival_col = ARRIVAL_COLUMNS[name]
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    if cuts is None:
        cuts = compute_slice_boundaries(
            df, arrival_col, slices or max(MIN_SLICES, size_bytes // _BYTES_PER_SLICE)
        )
    if size_bytes < spark.sparkContext.defaultParallelism * _MAX_BYTES_PER_TASK:
        # A small table has few input partitions, which would give each slice too few files to decode in parallel.
        df = df.repartition(_task_count_for_bytes(spark, size_bytes // (len(cuts) + 1)))
    return Replay(df, arrival_col, path, cuts)


def run_replays(replays: Sequence[Replay], queries: Sequence[StreamingQuery]) -> None:
    """Process all pending slices, then stop the queries. ``queries`` must be ordered from upstream to downstream."""
    try:
        for slice_id in sorted(
            {slice_id for replay in replays for slice_id in replay.waiting}
        ) or [None]:
            for replay in replays:
                replay.release(slice_id)
            for query in queries:
                query.processAllAvailable()
            for replay in replays:
                replay.set_played_aside()
    finally:
        for query in queries:
            query.stop()
