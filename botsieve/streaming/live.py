"""The production detector: reads a live topic from its latest offsets and expires entries by wall-clock time."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve.operators.rules import Rule, WindowRule
from botsieve.sources.topics import StartingOffsets, Topic
from botsieve.stores.history import HistoryStore
from botsieve.stores.registry import RegistryStore
from botsieve.streaming.detector import start_detector
from botsieve.streaming.runtime import StreamSettings


def start_live_detector(
    spark: SparkSession,
    topic: Topic,
    history: HistoryStore,
    registry: RegistryStore,
    checkpoint: str,
    *,
    starting: StartingOffsets = "latest",
    rule: Rule = WindowRule(),
    settings: StreamSettings = StreamSettings(),
    backlog: bool = False,
) -> StreamingQuery:
    """Subscribe to ``topic`` and run the detector until stopped.

    ``starting`` applies only to the first run; a restart resumes from the checkpoint without skipping records. Spark
    tracks its own offsets in a live topic and never reads one twice, so the deduplication shuffle is skipped.
    """
    return start_detector(
        topic.subscribe(spark, checkpoint, starting),
        history,
        registry,
        checkpoint,
        rule=rule,
        settings=settings,
        source=topic.name,
        wall_clock=True,
        drop_redelivered=False,
        backlog=backlog,
    )
