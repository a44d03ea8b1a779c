"""Tests for sharding, tokenization and sequence packing."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from botsieve.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from botsieve.llm.sharding import (
    assign_shards,
    build_hash_ring,
    plan_overflow,
    write_shards,
)
from botsieve.llm.tokens import Encoder, tokenize_into_pieces
from botsieve.session import session_options
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    collect_columns,
    random_text,
)
from tests.support import assert_same_rows


def test_overflow_moves_clockwise_after_primary_node_assignment():
    runs = plan_overflow([0, 1, 2], {0: 7, 1: 2}, 3)
    assert runs == [(0, 0, 3, 0, 0), (1, 0, 2, 1, 0), (0, 3, 4, 1, 2), (0, 4, 7, 2, 0)]


def test_shards_are_balanced_and_slots_contiguous_with_hot_key(spark, tmp_path):
    rows = (
        [(i, "a") for i in range(2000)]
        + [(7, f"text {i % 900}") for i in range(1000)]
        + edge_case_documents()
    )
    sharded_df = assign_shards(make_documents_df(spark, rows), 24, rows_per_cell=100)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    written_rows = collect_columns(
        spark.read.parquet(str(tmp_path / "shards")),
        "doc_id",
        "text",
        "shard",
        "slot",
        "arc",
    )
    assert_same_rows([row[:2] for row in written_rows], rows)
    sizes = Counter(row[2] for row in written_rows)
    assert (
        set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert_same_rows(
        [row[2:] for row in written_rows],
        [(s, slot, "extra") for s, n in sizes.items() for slot in range(n)],
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_shard_assignment_matches_sequential_hash_ring_traversal(spark):
    docs_df = make_documents_df(
        spark, [(i % 700 if i % 3 else 7, f"text {i}") for i in range(1_003)]
    )
    hashes = (
        shiftrightunsigned(xxhash64(*columns), 1)
        for columns in (["doc_id"], ["doc_id", "text", lit(1)])
    )
    assignments = collect_columns(
        assign_shards(docs_df, 5, virtual_nodes=4), *hashes, "shard"
    )
    ring = build_hash_ring(5, 4)
    quotas = [201, 201, 201, 200, 200]
    expected = []
    primary_arcs = [
        next((i for i, (end, _) in enumerate(ring) if position <= end), 0)
        for position, *_ in assignments
    ]
    unassigned = sorted(
        (arc, row_hash, position)
        for arc, (position, row_hash, _) in zip(primary_arcs, assignments)
    )
    for hops in range(len(ring)):
        for arc, row_hash, position in list(unassigned):
            if quotas[shard := ring[(arc + hops) % len(ring)][1]]:
                quotas[shard] -= 1
                expected.append((position, row_hash, shard))
                unassigned.remove((arc, row_hash, position))
    assert_same_rows(assignments, expected)


def test_hot_key_is_ranked_across_multiple_partitions(spark):
    docs_df = make_documents_df(
        spark, [(7, "same")] * 5_000 + [(i, "other") for i in range(1_000)]
    ).repartition(4)
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(spark, options):
        assignments = collect_columns(
            assign_shards(docs_df, 6, rows_per_cell=100),
            "shard",
            "slot",
            "text",
            spark_partition_id(),
        )
    assert_same_rows(
        [row[:2] for row in assignments],
        [(shard, slot) for shard in range(6) for slot in range(1_000)],
    )
    assert (
        max(
            Counter(
                partition_id for *_, text, partition_id in assignments if text == "same"
            ).values()
        )
        < 2_000
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = spark.range(60_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = (
        dict(collect_columns(assign_shards(docs_df, n_shards), "doc_id", "shard"))
        for n_shards in (24, 25)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) / len(before) < 0.1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_ids(tokenizer_file, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_file), name))
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"    \n\t\x1c\x85  　aé😀1.<'",
        "'s",
        "the",
        " of",
        "<|endoftext|>",
        "€",
        "\r\n",
        *"Z,:;!?",
    ]
    for _ in range(30):
        lengths = rng.choices(range(25), k=rng.randrange(1, 200))
        texts = ["".join(rng.choices(fragments, k=length)) for length in lengths]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_word_cache_eviction_keeps_frequent_words_and_preserves_ids(
    tokenizer_file, monkeypatch
):
    monkeypatch.setattr("botsieve.llm.tokens._MAX_CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = Encoder(tokenizer.to_str())
    for seed in range(20):
        texts = [
            random_text(seed, 300),
            "",
            f"é {random_text(seed + 1, 40)}" + " again" * 20 * (seed < 15),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
    assert " again" in encoder.words.to_pylist() and len(encoder.words) < 400


def test_best_fit_selects_fullest_bin_with_capacity():
    assert pack_best_fit([6, 8, 2, 4, 1], 10) == [[0, 3], [1, 2], [4]]


def test_single_group_packing_matches_brute_force_best_fit(spark):
    sizes = random.Random(3).choices(range(1, 101), k=400)
    bins = []
    for size in sorted(sizes, reverse=True):
        if not (
            candidate_bins := [
                bin_items for bin_items in bins if sum(bin_items) + size <= 100
            ]
        ):
            bins.append([])
        max(candidate_bins or bins[-1:], key=sum).append(size)
    totals_df = (
        pack_pieces(make_documents_df(spark, zip(sizes), "length INT"), 100)
        .groupBy("sequence_id")
        .sum("length")
    )
    assert_same_rows(
        collect_columns(totals_df, "sum(length)"),
        [(sum(bin_items),) for bin_items in bins],
    )


def test_multilevel_packing_is_near_optimal(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(1, 101),) for _ in range(4000)] + [(None,), (0,)]
    packed_rows = collect_columns(
        pack_pieces(make_documents_df(spark, rows, "length INT"), 100, 200),
        "sequence_id",
        "offset",
        "length",
    )
    assert_same_rows([row[2:] for row in packed_rows], rows)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (sequence_id, offset, length or 0)
        for sequence_id, offset, length in packed_rows
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 100
        and len(sequence_lengths) <= 1.04 * sum(sequence_lengths.values()) / 100
    )


def test_packing_terminates_when_no_items_combine_and_rejects_oversized_items(spark):
    large_items_df = spark.range(50).select(lit(60).alias("length"))
    assert (
        pack_pieces(large_items_df, 100, group_size=10)
        .select("sequence_id")
        .distinct()
        .count()
        == 50
    )
    with pytest.raises(ValueError):
        pack_pieces(large_items_df, 59)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rows = [(i, random_text(i, 7 * i)) for i in range(40)] + [
        (50, " a" * 127),
        (51, " a" * 128),
        *edge_case_documents(),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), tokenizer_file, 128), 128
    )
    sequence_rows = collect_columns(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids in sequence_rows
    }
    pieces = collect_columns(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    actual = [
        (*row[:3], *sequences[row[4]][row[5] : row[5] + row[3]].tolist())
        for row in pieces
    ]

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -128)[::-1]
        expected += [
            (doc_id, i, max(end - 128, 0), *ids[max(end - 128, 0) : end])
            for i, end in enumerate(ends)
        ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    empty_df = make_documents_df(spark, [])
    assert (
        assign_shards(empty_df, 24).collect()
        == pack_pieces(tokenize_into_pieces(empty_df, tokenizer_file)).collect()
        == []
    )
