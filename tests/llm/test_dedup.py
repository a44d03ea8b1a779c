"""Tests for exact, near-duplicate and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from botsieve.llm import blocks, near_dedup, substring_dedup
from botsieve.llm.blocks import DocumentBlocks, pack_columns, unpack_columns
from botsieve.llm.exact_dedup import (
    HASH_BASE,
    HASH_PRIMES,
    compute_fingerprints,
    mark_exact_duplicates,
)
from botsieve.llm.near_dedup import (
    NearDuplicateRule,
    mark_near_duplicates,
    weighted_jaccard,
    weighted_minhash,
)
from botsieve.llm.substring_dedup import remove_repeated_spans
from botsieve.session import session_options
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_documents,
    collect_columns,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_pack_columns_round_trip():
    columns = np.array([[-(2**63), 2**63 - 1, 0, -1], [1, 2, 3, 2**40]])
    assert unpack_columns(pack_columns(*columns), 2).tolist() == columns.tolist()


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    text = random_text(1, 50) + " é"
    expected_hashes = [
        sum(byte * pow(HASH_BASE, i, prime) for i, byte in enumerate(text.encode()))
        % prime
        for prime in HASH_PRIMES
    ]
    fingerprint = (
        compute_fingerprints(make_documents_df(spark, [(1, text)]), chunk_bytes)
        .first()
        .fingerprint
    )
    assert list(fingerprint) == [len(text.encode()), *expected_hashes]


def test_exact_dedup_handles_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        (3, "a b"),
        (2, "a\t\r\n b"),
        (1, " a b"),
        (4, "A b"),
        (4, "A  b"),
        (5, "a b"),
    ]
    marked_df = mark_exact_duplicates(make_documents_df(spark, rows), chunk_bytes=4096)
    assert_same_rows(
        collect_columns(marked_df, *DEDUP_COLUMNS),
        brute_force.select_canonical_documents(
            rows, [brute_force.collapse_whitespace(t) for _, t in rows]
        ),
    )
    assert set(collect_columns(marked_df, "key", "leader", "`odd.name`")) == {
        ("extra",) * 3
    }


def test_exact_dedup_resolves_fingerprint_collisions(spark):
    rows = list(
        enumerate(["aaaab", "aaaad", "aaaaf", "aaaad", "aaaab", "aaaaf", "caaab"])
    )
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, rows), chunk_bytes=2, primes=[2]
    )
    assert_same_rows(
        collect_columns(marked_df, *DEDUP_COLUMNS),
        brute_force.select_canonical_documents(rows, [text for _, text in rows]),
    )


def test_weighted_minhash_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    left = np.stack([np.arange(600), rng.integers(500, 3000, 600)])
    right = np.stack([np.arange(50, 650), rng.integers(500, 3000, 600)])
    matches = weighted_minhash(*left, 4000) == weighted_minhash(*right, 4000)
    assert matches.mean() == pytest.approx(weighted_jaccard(left, right), abs=0.025)


def test_near_duplicate_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 8_000)
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    cluster = [
        replace_random_words(random_text(1, 200), seed, seed % 6) for seed in range(90)
    ]
    chain = [random_text(2, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 3))
    other_texts = [
        random_text(seed, 80) + " " + random_text(3, 20) for seed in range(100, 130)
    ] + ["a b", "A  B", "a c", "la " * 300]
    rows = [
        *enumerate(random.Random(0).sample([*cluster, *chain, *other_texts], 150)),
        *edge_case_documents(),
    ]
    expected = brute_force.select_canonical_documents(
        rows, brute_force.group_near_duplicates(rows)
    )
    assert {26, 1} <= {size for _, _, size, _ in expected}
    assert_same_rows(
        collect_columns(
            mark_near_duplicates(make_documents_df(spark, rows)), *DEDUP_COLUMNS
        ),
        expected,
    )


def test_near_dedup_matches_brute_force_with_materialized_relay_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_OUT", 7)
    rows = [
        (i, replace_random_words(random_text(i // 2, 200), i, i % 2)) for i in range(40)
    ]
    shared_keys_df = DocumentBlocks.deal(make_documents_df(spark, rows)).shared_keys(
        lambda block: np.arange(3)
    )
    assert (
        shared_keys_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    expected = brute_force.select_canonical_documents(
        rows, brute_force.group_near_duplicates(rows)
    )
    assert_same_rows(
        collect_columns(
            mark_near_duplicates(make_documents_df(spark, rows)), *DEDUP_COLUMNS
        ),
        expected,
    )


def test_prefix_filter_has_no_false_negatives():
    rng, vectors = np.random.default_rng(2), []
    for _ in range(150):
        features = np.flatnonzero(rng.random(14) < 0.85)
        idf_weights = 1_000 - 37 * (features * 5 % 7)
        vectors.append(
            np.stack(
                [
                    features,
                    idf_weights * rng.choice([1] * 9 + [2], len(features)),
                    idf_weights,
                ]
            )
        )
    prefixes = [
        {
            row[0]: row[1:]
            for row in near_dedup.compute_filter_prefix(vector, 0.8).T.tolist()
        }
        for vector in vectors
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if weighted_jaccard(vectors[a], vectors[b]) >= 0.8
    ]
    assert len(similar_pairs) > 200
    for left, right in ((prefixes[a], prefixes[b]) for a, b in similar_pairs):
        assert any(
            left[key][1] >= right[key][0] and right[key][1] >= left[key][0]
            for key in left.keys() & right.keys()
        )


def test_shared_template_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(threshold: float, tile) -> None:
        raise AssertionError("A bucket's members were compared pair by pair")

    monkeypatch.setattr(near_dedup, "_link_tile", fail_if_called)
    rows = [
        (i, f"{random_text(1, 200)} {random_text(10 + i // 2, 20)} own{i}")
        for i in range(1_000)
    ]
    expected = brute_force.select_canonical_documents(rows, [i // 2 for i, _ in rows])
    assert_same_rows(
        collect_columns(
            mark_near_duplicates(make_documents_df(spark, rows)), *DEDUP_COLUMNS
        ),
        expected,
    )


def test_near_duplicate_rule_rejects_zero_idf_floor():
    with pytest.raises(ValueError):
        NearDuplicateRule(idf_floor=0)


@pytest.mark.parametrize(
    "window, vocabulary, fan_out", [(50, 50_000, 512), (6, 3, 512), (50, 50_000, 2)]
)
def test_repeated_span_removal_matches_brute_force(
    spark, monkeypatch, window, vocabulary, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    first = random_text(1, 150, vocabulary)
    second = random_text(2, 120, vocabulary)
    texts = [
        first,
        second,
        f"{first} {second}",
        replace_random_words(first, 1, 1),
        f"{second}\n{second}",
    ]
    texts += [" ".join(first.split()[:49])]
    texts += [
        f"{random_text(seed, 30, vocabulary)}  {replace_random_words(second, seed, 1)}"
        for seed in range(10, 30)
    ]
    texts += [
        " ".join(first.split()[30:90] + second.split()[10:75]),
        "la " * 200,
        "la " * 120,
    ]
    rows = [
        *enumerate(texts),
        (3, replace_random_words(first, 2, 1)),
        *edge_case_documents(),
    ]
    cleaned = collect_columns(
        remove_repeated_spans(make_documents_df(spark, rows), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    actual = [
        (*counts, " ".join(brute_force.split_words(text))) for *counts, text in cleaned
    ]
    assert_same_rows(actual, brute_force.remove_repeated_ngrams(rows, window))


def test_spans_split_at_graph_branches_and_record_source_id(spark):
    rows = [
        (1, "a b c d e"),
        (2, "x b c f g"),
        (3, "a b c f g"),
        (4, "keep\n\na b c d e\tthis"),
    ]
    cleaned = {
        row.doc_id: row
        for row in remove_repeated_spans(
            make_documents_df(spark, rows), window=3
        ).collect()
    }
    assert [tuple(span) for span in cleaned[3].spans] == [(0, 3, 1), (1, 5, 2)]
    assert [tuple(span) for span in cleaned[4].spans] == [(1, 4, 1), (2, 6, 1)]
    assert cleaned[4].text == "keep\n\n\tthis"


def test_joins_contract_single_edges_into_one_path(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "EDGES_PER_ROW", 1)
    rows = [(1, random_text(1, 700)), (2, f"before {random_text(1, 600)} after")]
    spans = dict(
        collect_columns(
            remove_repeated_spans(make_documents_df(spark, rows)), "doc_id", "spans"
        )
    )
    assert spans == {1: [], 2: [{"start": 1, "end": 601, "source_id": 1}]}


@pytest.fixture
def flooded(monkeypatch) -> list[tuple]:
    """Return skewed rows: a third are copies of one row, and another sixth have a null ID and text."""
    monkeypatch.setattr(blocks, "PART_BYTES", 2_000)
    hot_text = random_text(1, 120)
    other_rows = [(i, random_text(i, 120)) for i in range(10, 156)]
    other_rows += [
        (1, f"{random_text(2, 90)} {' '.join(hot_text.split()[:60])}"),
        (6, hot_text),
        (7, replace_random_words(hot_text, 1, 1)),
        (8, ""),
    ]
    return random.Random(0).sample(
        [*[(5, hot_text)] * 100, *[(None, None)] * 50, *other_rows], 300
    )


def test_hot_key_is_distributed_across_all_blocks(spark, flooded):
    partitioned_df = DocumentBlocks.deal(make_documents_df(spark, flooded)).texts
    assert_same_rows(
        collect_columns(partitioned_df, "doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in flooded],
    )
    block_counts = [
        count
        for _, count in collect_rows(
            partitioned_df.filter("doc_id = 5").groupBy("block").count()
        )
    ]
    assert len(block_counts) == 8 and max(block_counts) < 20


def test_near_and_substring_dedup_match_brute_force_on_skewed_data(spark, flooded):
    docs_df = make_documents_df(spark, flooded)
    expected = brute_force.select_canonical_documents(
        flooded, brute_force.group_near_duplicates(flooded)
    )
    assert_same_rows(
        collect_columns(mark_near_duplicates(docs_df), *DEDUP_COLUMNS), expected
    )
    cleaned = collect_columns(
        remove_repeated_spans(docs_df), "doc_id", "n_words", "n_removed", "text"
    )
    actual = [
        (*counts, " ".join(brute_force.split_words(text))) for *counts, text in cleaned
    ]
    assert_same_rows(actual, brute_force.remove_repeated_ngrams(flooded, 50))


def test_exact_dedup_keeps_one_copy_of_hot_key_spread_across_partitions(spark, flooded):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        marked_df = mark_exact_duplicates(
            make_documents_df(spark, flooded).repartition(8), chunk_bytes=256
        )
        rows = collect_columns(
            marked_df.withColumn("task", spark_partition_id()), *DEDUP_COLUMNS, "task"
        )
    expected = brute_force.select_canonical_documents(
        flooded, [brute_force.collapse_whitespace(text) for _, text in flooded]
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len({partition_id for doc_id, *_, partition_id in rows if doc_id == 5}) > 1


@pytest.mark.parametrize(
    "operator", [mark_exact_duplicates, mark_near_duplicates, remove_repeated_spans]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
