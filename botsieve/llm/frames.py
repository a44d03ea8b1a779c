"""DataFrame helpers for building row keys, materializing intermediate results and joining results to the input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from botsieve.operators.joins import split_by_bitmap_filter
from botsieve.session import truncate_lineage, session_options, estimate_task_count

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_of(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a key that distinguishes rows even if their ids are null or duplicated. It sorts by id, nulls last.

    Rows with the same id and content (``text`` by default) share a key, and therefore get the same results.
    """
    return struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(*map(text_of, content_columns or ["text"])).alias("variant"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def estimate_num_files(df: DataFrame, per_row: int = 1) -> int:
    """Estimate the file count for a narrow result with about ``per_row`` rows per row of ``df``. Triggers a count."""
    return estimate_task_count(df.sparkSession, per_row * df.count())


def materialize(df: DataFrame, n_files: int | None = None) -> DataFrame:
    """Run ``truncate_lineage`` on ``df`` and clean up the shuffle files written while computing it."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return truncate_lineage(df.select("*"), n_files)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has at most one row per ``key``, replacing any columns of the same name."""
    key_col = unique_column_name(df, "row_key")
    result_cols = results.drop("key").columns
    keyed_df = df.withColumn(key_col, key).drop(*result_cols)
    return keyed_df.join(
        results.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def join_sparse_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Like ``join_results``, for materialized results that match few rows. The rest are rescanned, not shuffled."""
    key_col = unique_column_name(df, "row_key")
    result_schema = results.drop("key").schema
    results = results.withColumnRenamed("key", key_col)
    candidates, unmatched = split_by_bitmap_filter(
        df.withColumn(key_col, key).drop(*result_schema.names), results, [key_col]
    )
    null_cols = {field.name: lit(None).cast(field.dataType) for field in result_schema}
    return (
        candidates.join(results, key_col, "left")
        .drop(key_col)
        .union(unmatched.drop(key_col).withColumns(null_cols))
    )


def _mark_one_row_per_key(duplicates: DataFrame, key_col: str) -> DataFrame:
    """Set ``kept`` on one row per key. Row ids are assigned within partitions, so no task needs all rows of a key."""
    id_col = unique_column_name(duplicates, "place")
    indexed = materialize(duplicates.withColumn(id_col, monotonically_increasing_id()))
    first_rows = (
        indexed.groupBy(key_col)
        .agg(F.min(id_col).alias(id_col))
        .select(id_col, lit(True).alias("kept"))
    )
    return (
        indexed.drop("kept")
        .join(first_rows, id_col, "left")
        .withColumn("kept", col("kept").isNotNull())
        .drop(id_col)
    )


def mark_kept_documents(
    docs: DataFrame, groups: DataFrame, n_files: int | None = None
) -> DataFrame:
    """Add ``keep_id, group_size, kept`` to documents, from ``groups`` with columns ``key, n_rows, leader, group_size``.

    A document missing from ``groups`` is a singleton. If a group's leader row is duplicated, only one copy is kept.
    """
    key_col = unique_column_name(docs, "row_key")
    group_col = unique_column_name(docs, "found")
    is_duplicate_leader = expr("key = leader AND n_rows > 1").alias("is_contested")
    group_struct = struct(
        "leader", "group_size", expr("key = leader AS leads"), is_duplicate_leader
    )
    group = col(group_col)
    results = materialize(groups.select("key", group_struct.alias(group_col)), n_files)
    output_cols = {
        "keep_id": coalesce(group["leader"], key_col)["id"],
        "group_size": coalesce(group["group_size"], lit(1).cast("long")),
        "kept": coalesce(group["leads"], lit(True)),
    }
    marked = join_sparse_results(
        docs.withColumn(key_col, row_key()), col(key_col), results
    ).withColumns(output_cols)
    if not results.filter(group["is_contested"]).isEmpty():
        resolved = marked.filter(group.isNull() | ~group["is_contested"])
        marked = resolved.unionByName(
            _mark_one_row_per_key(marked.filter(group["is_contested"]), key_col)
        )
    return marked.drop(key_col, group_col)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which the output of ``operator`` satisfies ``condition``.

    Columns other than ``doc_id`` and ``text`` are packed into a struct, so they cannot collide with those it adds.
    """
    field_names = {
        name: f"column_{i}"
        for i, name in enumerate(docs.drop("doc_id", "text").columns)
    }
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`").alias(field)
        for name, field in field_names.items()
    ]
    filtered = operator(
        docs.select("doc_id", "text", struct(lit(0), *passthrough_cols).alias("others"))
    ).filter(condition)
    original_cols = (
        col("others")[field_names[name]].alias(name) if name in field_names else name
        for name in docs.columns
    )
    return filtered.select(*original_cols)
