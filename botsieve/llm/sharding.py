"""Sharding on a consistent-hash ring with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each row hashes to the arc that ends at the next virtual node. Every shard has an equal quota, and rows whose shard is
full overflow clockwise to the next node with spare capacity. Overflow depends only on the row count per arc, so the
driver plans from those counts alone, and each row's shard and slot are derived from its rank within its arc.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from botsieve.llm.frames import materialize, unique_column_name
from botsieve.operators.joins import lookup_join

MAX_RING_NODES = 1 << 20
ROWS_PER_CELL = 500_000

_RING_BITS = 63


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return ``position, shard`` for each virtual node, in ring order. A shard's nodes are independent of other shards."""
    if min(n_shards, virtual_nodes) < 1 or n_shards * virtual_nodes > MAX_RING_NODES:
        raise ValueError(f"A ring needs between 1 and {MAX_RING_NODES} virtual nodes")
    names = (
        (f"{shard}/{node}".encode(), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    return sorted(
        (int.from_bytes(hashlib.blake2b(name, digest_size=8).digest()) >> 1, shard)
        for name, shard in names
    )


def plan_overflow(
    node_shards: Sequence[int], loads: dict[int, int], n_shards: int
) -> list[tuple[int, int, int, int, int]]:
    """Assign each arc's rows to shards. Returns ``arc, first rank, end rank, shard, first slot`` for each rank range.

    Every arc tries its own node before any arc tries the next one, so overflow never displaces a row from its own node.
    """
    quota, remainder = divmod(sum(loads.values()), n_shards)
    shard_sizes, rank_ranges = [0] * n_shards, []
    pending, hops = dict.fromkeys(sorted(loads), 0), 0
    while pending:
        for arc, n_assigned in pending.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            n_rows = min(
                loads[arc] - n_assigned,
                quota + (shard < remainder) - shard_sizes[shard],
            )
            if n_rows:
                rank_ranges.append(
                    (arc, n_assigned, n_assigned + n_rows, shard, shard_sizes[shard])
                )
                pending[arc] += n_rows
                shard_sizes[shard] += n_rows
        pending, hops = {
            arc: n_assigned
            for arc, n_assigned in pending.items()
            if n_assigned < loads[arc]
        }, hops + 1
    return rank_ranges


def _build_broadcast_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], column_names: str
) -> DataFrame:
    """Build a ring-sized integer table with a broadcast hint. Rows are passed as one literal to avoid Python workers."""
    fields = from_json(lit(str([list(row) for row in rows])), "array<array<bigint>>")
    exploded = spark.range(0, 1, 1, 1).select(explode(fields).alias("fields"))
    return broadcast(
        exploded.select(
            *(
                col("fields")[index].alias(name)
                for index, name in enumerate(column_names.split())
            )
        )
    )


def _split_arcs_by_sector(
    positions: Sequence[int], sector_bits: int
) -> list[tuple[int, int, int, int]]:
    """Split arcs at evenly spaced sector boundaries to allow an equi-join lookup. Returns ``sector, low, high, arc``."""
    sector_ends = [
        ((sector + 1) << sector_bits) - 1
        for sector in range(1 << (_RING_BITS - sector_bits))
    ]
    highs = sorted({*positions, *sector_ends})
    lows = [0, *(high + 1 for high in highs)]
    arcs = [bisect_left(positions, high) % len(positions) for high in highs]
    return [
        (high >> sector_bits, low, high, arc)
        for low, high, arc in zip(lows, highs, arcs)
    ]


def _salt_hot_keys(with_cells: DataFrame, rows_per_cell: int) -> DataFrame:
    """Salt each ``draw`` value with more than ``rows_per_cell`` rows into dedicated cells that sort after its original one.

    These rows are indistinguishable, so the salt comes from ``monotonically_increasing_id`` and is materialized to keep
    it stable.
    """
    counts = (
        with_cells.groupBy("arc", "draw")
        .agg(count("*").alias("weight"))
        .filter(col("weight") > rows_per_cell)
    )
    hot_keys = materialize(
        counts.withColumn("n_lots", ceil(col("weight") / rows_per_cell))
    )
    if hot_keys.isEmpty():
        return with_cells
    tagged = lookup_join(with_cells, hot_keys, ["arc", "draw"], "left")
    salt = pmod(xxhash64(monotonically_increasing_id()), "n_lots")
    salted = materialize(
        tagged.filter("n_lots IS NOT NULL").withColumns(
            {"flood": col("draw"), "lot": salt}
        )
    )
    unsalted = tagged.filter("n_lots IS NULL").withColumns(
        {"flood": lit(-1.0), "lot": lit(0)}
    )
    return unsalted.unionByName(salted).withColumn(
        "cell", struct("cell", "flood", "lot")
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    tie_break: Sequence[str] = ("text",),
    virtual_nodes: int = 256,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add ``shard``, balanced to within one row, and ``slot``, a contiguous zero-based index within each shard.

    Adding a shard moves only slightly more than that shard's share of the rows. The input is read several times, so
    it must be deterministic.

    Null keys are hashed like any other key. Rows with the same key start at the same node and overflow as usual, in an
    order determined by the ``tie_break`` columns; duplicate rows get separate slots. Texts are only hashed, so null,
    empty and long texts need no special handling. Existing columns with the output names are overwritten, all others
    pass through, and empty input produces empty output.
    """
    spark = df.sparkSession
    positions, node_shards = zip(*build_hash_ring(n_shards, virtual_nodes))
    sector_bits = _RING_BITS - len(positions).bit_length()
    payload_col = unique_column_name(df, "ring")
    position = shiftrightunsigned(xxhash64(key), 1)
    sort_key = shiftrightunsigned(xxhash64(key, *tie_break, lit(1)), 11) / float(
        1 << 53
    )
    hashed = df.select(
        struct("*").alias(payload_col),
        position.alias("position"),
        sort_key.alias("draw"),
    )

    segments = _build_broadcast_table(
        spark, _split_arcs_by_sector(positions, sector_bits), "sector low high arc"
    )
    in_segment = (shiftright("position", sector_bits) == col("sector")) & expr(
        "position BETWEEN low AND high"
    )
    with_arcs = hashed.join(segments, in_segment).select(payload_col, "arc", "draw")
    loads = dict(with_arcs.groupBy("arc").count().collect())

    # Split large arcs into cells (ordered ranges of "draw") to bound the size of each ranking window partition.
    cells_per_arc = _build_broadcast_table(
        spark,
        [(arc, -(-load // rows_per_cell)) for arc, load in loads.items()],
        "arc n_cells",
    )
    with_cells = with_arcs.join(cells_per_arc, "arc").withColumn(
        "cell", floor(col("draw") * col("n_cells"))
    )
    if max(loads.values(), default=0) > rows_per_cell:
        with_cells = _salt_hot_keys(with_cells, rows_per_cell)
    rank_offset = F.sum("count").over(Window.partitionBy("arc").orderBy("cell")) - col(
        "count"
    )
    cell_offsets = (
        with_cells.groupBy("arc", "cell")
        .count()
        .select("arc", "cell", rank_offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("arc", "cell").orderBy("draw"))
        - 1
    )
    ranked = with_cells.join(cell_offsets, ["arc", "cell"]).select(
        payload_col, "arc", rank.alias("rank")
    )

    rank_ranges = _build_broadcast_table(
        spark,
        plan_overflow(node_shards, loads, n_shards),
        "arc first_rank end_rank shard first_slot",
    )
    assigned = ranked.join(rank_ranges, "arc").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    passthrough_cols = [
        col(payload_col)[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return assigned.select(
        *passthrough_cols,
        col("shard").cast("int"),
        expr("first_slot + rank - first_rank AS slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with consecutive, sorted slots per file."""
    by_file = sharded.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    by_file.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
