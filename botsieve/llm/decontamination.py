"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Within each window, the word n-gram with the minimum hash is selected as a fingerprint. The selection depends only on
the window's words, so a window shared by a document and a benchmark item yields the same fingerprint in both. The two
sides are joined on fingerprints, and each match is expanded to its windows, which are then compared exactly. Items that
share a window are grouped into one list, so a common prompt does not cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from botsieve.functions.identifiers import text_digest
from botsieve.llm.frames import (
    join_sparse_results,
    estimate_num_files,
    row_key,
    materialize,
)
from botsieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    ngram_hashes,
    run_starts,
    sliding_minimum,
    iter_text_slices,
)
from botsieve.operators.joins import skew_join

FILTER_BITS = 1 << 26

_FINGERPRINTS_DDL = (
    "ARRAY<STRUCT<gram: BIGINT, width: INT, start: BIGINT, words: ARRAY<STRING>>>"
)
_FINGERPRINT_TYPE = pa.struct(
    [
        ("gram", pa.int64()),
        ("width", pa.int32()),
        ("start", pa.int64()),
        ("words", pa.list_(pa.string())),
    ]
)


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of the windows at ``window_starts``, each with its first window and its window count.

    Ties are broken in favour of the leftmost n-gram.
    """
    ngram_size = (width + 1) // 2
    ngrams = ngram_hashes(hashes, ngram_size)
    sort_keys = ngrams & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    min_positions = sliding_minimum(sort_keys, width - ngram_size + 1)[
        window_starts
    ].astype(np.uint32)
    run_offsets = run_starts(min_positions)
    return (
        ngrams[min_positions[run_offsets]].view(np.int64),
        window_starts[run_offsets],
        np.diff(run_offsets, append=len(min_positions)),
    )


def _fingerprint_texts(
    texts: pa.Array,
    widths: Sequence[int],
    window: int,
    bitmap_filter: np.ndarray | None,
) -> pa.Array:
    """Return each text's fingerprints, each with the ``words`` from ``start`` covered by the windows that selected it.

    Benchmark items have no ``bitmap_filter`` and use only their word count, capped at ``window``, as the width.
    Documents are fingerprinted at every width.
    """
    tokens = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
    hashes = tokens.hashes()
    fingerprints = [[] for _ in range(len(texts))]
    for width in widths:
        window_starts = tokens.windows(width)
        if bitmap_filter is None:
            window_starts = window_starts[
                np.minimum(tokens.counts[tokens.owners(window_starts)], window) == width
            ]
        selected = np.stack(winnow(hashes, window_starts, width))
        if bitmap_filter is not None:
            bit_indices = selected[0] & (FILTER_BITS - 1)
            selected = selected[
                :, bitmap_filter[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            ]
        for (gram, start, n_windows), text_index in zip(
            selected.T.tolist(), tokens.owners(selected[1]).tolist()
        ):
            covered_words = tokens.span(start, start + n_windows + width - 1)
            fingerprints[text_index].append(
                (gram, width, start - int(tokens.first[text_index]), covered_words)
            )
    return pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE))


def _explode_windows(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Explode fingerprints into one row per window, with ``id_column`` followed by ``gram, width, start, passage``."""
    exploded = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS shift"
    )
    passage = "array_join(slice(words, shift + 1, width), ' ') AS passage"
    return exploded.selectExpr(
        id_column, "gram", "width", "start + shift AS start", passage
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``gram, width, passage, items, holders`` per distinct window. ``holders`` is a digest of ``items``."""

    @arrow_udf(_FINGERPRINTS_DDL)
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _fingerprint_texts(batch, range(1, window + 1), window, None)
                for batch in iter_text_slices(texts)
            ]
        )

    fingerprints = benchmark.select("item_id", inline(fingerprint("text")))
    grouped_windows = _explode_windows(fingerprints, "item_id").groupBy(
        "gram", "width", "passage"
    )
    window_items = grouped_windows.agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return window_items.withColumn("holders", text_digest(to_json("items")))


def _document_fingerprints(
    docs: DataFrame, benchmark_windows: DataFrame, window: int
) -> DataFrame:
    """Return each document fingerprint with its row ``key``.

    A bitmap filter, fixed at ``FILTER_BITS`` bits regardless of benchmark size, drops most non-matching fingerprints.
    """
    widths = sorted(
        row.width for row in benchmark_windows.select("width").distinct().collect()
    )
    slot = expr(f"pmod(gram, {FILTER_BITS}) div 64")
    bitmask = expr("bit_or(shiftleft(1L, int(pmod(gram, 64))))")
    slots, bitmasks = (
        column.to_numpy()
        for column in benchmark_windows.groupBy(slot).agg(bitmask).toArrow().columns
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[slots] = bitmasks
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf(_FINGERPRINTS_DDL)
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _fingerprint_texts(batch, widths, window, broadcast_bitmap.value)
                for batch in iter_text_slices(texts)
            ]
        )

    return docs.select(row_key().alias("key"), inline(fingerprint("text")))


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits in a single pass, returning ``key, n_hit, hit_spans``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return (
        hits.withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(expr("sum(end - start) AS n_hit"), spans.alias("hit_spans"))
    )


def _count_words(text_column: str) -> Column:
    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    TokenizedTexts(batch, ALPHANUMERIC_TRANSLATION).counts
                    for batch in iter_text_slices(texts)
                ]
            )
        )

    return count(text_column)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with a benchmark item.

    Adds ``n_words, n_hit, hit_spans, item_ids, contaminated``. ``benchmark`` has columns ``item_id, text``; an item
    shorter than ``window`` must match in full. Words are runs of ASCII letters, ASCII digits and non-ASCII characters,
    with A to Z lowercased. ``hit_spans`` are disjoint word ranges.

    Null and empty texts have no words in either input, and texts are never truncated. IDs do not affect matching:
    documents with null or duplicate IDs get the results for their own text, and an item with a null ID produces hits
    but is omitted from ``item_ids``. Existing columns with the output names are replaced; all others pass through. An
    empty benchmark flags nothing, and empty ``docs`` give empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    benchmark_windows = materialize(_benchmark_windows(benchmark, window))
    candidates = skew_join(
        _document_fingerprints(docs, benchmark_windows, window),
        benchmark_windows.select("gram").distinct(),
        ["gram"],
    )
    matched = skew_join(
        _explode_windows(candidates, "key"),
        benchmark_windows.select("gram", "passage", "holders"),
        ["gram", "passage"],
    )
    hits = materialize(
        matched.selectExpr("key", "start", "start + width AS end", "holders").distinct()
    )
    item_lists = benchmark_windows.select("holders", "items").distinct()
    matched_item_lists = skew_join(
        hits.select("key", "holders").distinct(), item_lists, ["holders"]
    )
    items_per_doc = matched_item_lists.groupBy("key").agg(
        expr("sort_array(array_distinct(flatten(collect_list(items)))) AS item_ids")
    )
    marked = join_sparse_results(
        docs,
        row_key(),
        materialize(
            _merge_hit_spans(hits).join(items_per_doc, "key"), estimate_num_files(hits)
        ),
    )
    return marked.withColumns(
        {
            "n_words": _count_words("text"),
            "n_hit": coalesce("n_hit", lit(0)),
            **{name: coalesce(name, array()) for name in ("hit_spans", "item_ids")},
            "contaminated": col("n_hit").isNotNull(),
        }
    )
