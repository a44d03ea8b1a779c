"""Spark session setup, and helpers for caching and checkpointing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each micro-batch rebuilds its query plans and uses more generated classes than the default codegen cache holds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_micro_batch_caches: ContextVar[ExitStack | None] = ContextVar(
    "micro_batch_caches", default=None
)
_micro_batch_session: ContextVar[SparkSession] = ContextVar("micro_batch_session")


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("botsieve").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="botsieve-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return the ``chosen`` path if given, otherwise a unique path under the shared folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_shared_folder(spark)}/botsieve/{purpose}-{uuid.uuid4().hex}"
    )


def truncate_lineage(rows: DataFrame, n_files: int | None = None) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they are computed once and survive executor loss.

    Every partition, even an empty one, becomes a file and a task in each later read. For narrow rows, set ``n_files``
    to repartition first. The shuffle comes after the last transformation, so that stage keeps its parallelism.
    """
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return (rows.repartition(n_files) if n_files else rows).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the ``with`` block, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def micro_batch(spark: SparkSession) -> Iterator[None]:
    """Scope the processing of one micro-batch. DataFrames passed to ``materialize`` are unpersisted on exit."""
    with ExitStack() as stack:
        stack.callback(_micro_batch_caches.reset, _micro_batch_caches.set(stack))
        stack.callback(_micro_batch_session.reset, _micro_batch_session.set(spark))
        yield


def get_current_session(spark: SparkSession) -> SparkSession:
    """Return the stream's session, which has the stream's settings, inside a ``micro_batch``; otherwise ``spark``."""
    return _micro_batch_session.get(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse: cache them inside a ``micro_batch``, otherwise checkpoint them.

    Checkpointing in a stream would leave files behind after every batch, and a stream can recompute lost partitions.
    """
    stack = _micro_batch_caches.get()
    return (
        truncate_lineage(rows) if stack is None else stack.enter_context(cached(rows))
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside the ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count of one per core, or more if a task would exceed ``ROWS_PER_TASK`` rows.

    AQE sizes partitions by compressed bytes, making them too large for a stage that holds several copies of its rows.
    """
    return max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK + 1)
