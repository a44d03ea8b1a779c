"""Hierarchical best-fit bin packing.

Groups of bounded size are packed in parallel using best-fit decreasing. Nearly full bins are final. Underfull bins
become the items of the next level, where those from different groups are combined and repacked.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from botsieve.llm.frames import materialize, unique_column_name
from botsieve.session import estimate_task_count

_BINS_SCHEMA = (
    "tag BIGINT, size BIGINT, members ARRAY<STRUCT<item: BIGINT, offset: BIGINT>>"
)
_MEMBER_TYPE = pa.struct([("item", pa.int64()), ("offset", pa.int64())])
_BINS_ARROW_SCHEMA = pa.schema(
    [("tag", pa.int64()), ("size", pa.int64()), ("members", pa.list_(_MEMBER_TYPE))]
)
_MIN_SHRINKAGE = 0.01


def pack_best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, in the given order, to the fullest bin it fits in. Returns the item indices of each bin."""
    bins, bins_by_free_space, free_spaces = [], {}, []
    for item, size in enumerate(sizes):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            target_bin, free_space = [], capacity
            bins.append(target_bin)
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
        target_bin.append(item)
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(target_bin)
    return bins


def _pack_level(
    items: DataFrame, level: int, n_groups: int, capacity: int
) -> DataFrame:
    """Hash-partition the items, which are themselves bins, into ``n_groups`` groups and pack each into larger bins."""

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("size", "descending"), ("tag", "ascending")]).to_pylist()
        bins = []
        for bin_items in pack_best_fit([row["size"] for row in rows], capacity):
            members, size = [], 0
            for row in (rows[item] for item in bin_items):
                members += [
                    {"item": member["item"], "offset": size + member["offset"]}
                    for member in row["members"]
                ]
                size += row["size"]
            bins.append(
                {"tag": rows[bin_items[0]]["tag"], "size": size, "members": members}
            )
        return pa.Table.from_pylist(bins, _BINS_ARROW_SCHEMA)

    grouped = items.withColumn(
        "group", pmod(xxhash64("tag", lit(level)), lit(n_groups))
    ).groupBy("group")
    return grouped.applyInArrow(pack_group, _BINS_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    group_size: int = 8192,
    min_fill_ratio: float = 0.995,
) -> DataFrame:
    """Pack rows by ``length`` into sequences of at most ``capacity`` tokens, adding ``sequence_id, offset``.

    Each task packs at most about ``group_size`` items. Packing stops once the remaining items fit in one group, or
    when a level reduces their number by less than 1%.

    A null length is treated as 0, and a length below 0 or above ``capacity`` raises an error. Duplicate rows are packed
    as separate pieces, and ties are broken by input order. Existing columns with the output names are overwritten, all
    others pass through, and empty input produces empty output.
    """
    item_col = unique_column_name(pieces, "item")
    with_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, monotonically_increasing_id()
        )
    )
    length = coalesce(col("length").cast("long"), lit(0))
    n_items, n_invalid = with_ids.agg(
        count_if(length < capacity), count_if(~length.between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not fit a sequence of {capacity} tokens"
        )

    member = struct(col(item_col).alias("item"), lit(0).cast("long").alias("offset"))
    items = with_ids.select(
        col(item_col).alias("tag"), length.alias("size"), array(member).alias("members")
    )
    final_bins = [items.filter(col("size") == capacity)]
    items = items.filter(col("size") < capacity)
    n_files = estimate_task_count(pieces.sparkSession, n_items)
    while n_items:
        n_groups = -(-n_items // group_size)
        bins = materialize(
            _pack_level(items, len(final_bins), n_groups, capacity), n_files
        )
        is_underfull = col("size") < min_fill_ratio * capacity
        n_underfull = bins.filter(is_underfull).count() if n_groups > 1 else 0
        if not 0 < n_underfull <= (1 - _MIN_SHRINKAGE) * n_items:
            final_bins.append(bins)
            break
        final_bins.append(bins.filter(~is_underfull))
        items = bins.filter(is_underfull)
        n_items = n_underfull
    assignments = reduce(DataFrame.unionByName, final_bins).select(
        col("tag").alias("sequence_id"), inline("members")
    )
    return with_ids.join(
        assignments.withColumnRenamed("item", item_col), item_col
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's token ids and the start offset of each document."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
