"""Per-second click counts, partitioned into time blocks so that an IP's history is never processed as one group.

Bot IPs are the skewed keys of a click table. Every rule therefore operates on counts per IP and second, which are
partially aggregated before the shuffle, and evaluates them one time block at a time. Each block also gets copies of
the neighbouring seconds within the rule's lookback and lookahead. This overlap keeps verdicts exact, while a task
holds only a few thousand rows per group regardless of how many clicks an IP sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count, spark_partition_id

SECOND_KEY = ("ip", "event_time")
BLOCK_COLUMNS = ("block", "block_size", "offset")

BLOCK_SIZE = 4_096

# Number of salt values. Caps a block's rows per second, so that a full block is about the right size for one task.
_LANES = 64


def count_clicks_per_second(clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per ``ip`` and ``event_time`` with the ``clicks`` count and any extra aggregates."""
    return clicks.groupBy(*SECOND_KEY).agg(count("*").alias("clicks"), *extra_aggs)


def assign_time_blocks(
    df: DataFrame,
    lookback: int,
    lookahead: int,
    order_col: str = "event_time",
    min_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each row to its time block and replicate it to any adjacent block whose overlap includes it.

    A block's overlap covers ``lookback`` seconds before its start and ``lookahead`` seconds after its end. Adds
    ``block``, ``block_size`` and the row's ``offset`` from the block start; a replicated row's offset is outside the
    block's bounds. Order window frames by ``offset``, which unlike ``order_col`` cannot overflow.
    """
    block_bits = (max(min_size, 4 * lookback, 4 * lookahead) - 1).bit_length()
    block_size = 1 << block_bits
    offset = f"({order_col} & {block_size - 1})"
    shifts = f"CASE WHEN {offset} < {lookahead} THEN array(0, -1) WHEN {offset} >= {block_size - lookback} THEN array(0, 1) END"
    return df.selectExpr(
        "*", f"explode(coalesce({shifts}, array(0))) AS _shift"
    ).selectExpr(
        *df.columns,
        f"shiftright({order_col}, {block_bits}) + _shift AS block",
        f"{block_size} AS block_size",
        f"{offset} - _shift * {block_size} AS offset",
    )


def count_clicks_in_blocks(
    clicks: DataFrame, lookback: int, lookahead: int, num_partitions: int
) -> DataFrame:
    """Count clicks per second, assign time blocks, and repartition by IP and block.

    A second may be split across several partial counts. Most seconds contain a single click, so map-side aggregation
    would need a hash table as large as the input split. Clicks are instead counted after a shuffle to
    ``num_partitions``, salted by source partition ID to spread hot keys.
    """
    salted_clicks = clicks.select(
        *SECOND_KEY, (spark_partition_id() % _LANES).alias("lane")
    )
    partial_counts = (
        salted_clicks.repartition(num_partitions, *salted_clicks.columns)
        .groupBy(*salted_clicks.columns)
        .agg(count("*").alias("clicks"))
    )
    return assign_time_blocks(
        partial_counts.drop("lane"), lookback, lookahead
    ).repartition(num_partitions, "ip", "block")


def block_window_spec(
    keys: Sequence[str] = ("ip",), order_col: Column | str = "offset"
) -> WindowSpec:
    """Return a window spec partitioned by ``keys`` and block, in time order by default."""
    return Window.partitionBy(*keys, "block").orderBy(order_col)


def drop_block_overlap(blocks: DataFrame) -> DataFrame:
    """Undo ``assign_time_blocks`` by dropping the replicated rows and the block columns."""
    return blocks.filter("offset >= 0 AND offset < block_size").drop(*BLOCK_COLUMNS)
