"""Tests for exact inner products in the residue number system and for hard negative mining."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from botsieve.llm.hard_negatives import MiningConfig, mine_hard_negatives
from botsieve.llm.residues import inner_products, select_primes, to_residues
from botsieve.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, collect_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def compute_inner_products(left: np.ndarray, right: np.ndarray) -> tuple[list, int]:
    primes = select_primes(left, right)
    residues = [to_residues(matrix, primes) for matrix in (left, right)]
    assert residues[0].dtype == np.float32
    return inner_products(*residues, primes).tolist(), len(primes)


@pytest.mark.parametrize(
    "limit, width, n_primes", [(1, 3, 1), (128, 64, 3), (10**5, 5000, 6), (2**30, 6, 9)]
)
def test_residue_products_are_exact_beyond_float_precision(limit, width, n_primes):
    left, right = np.random.default_rng(width).integers(
        -limit, limit + 1, (2, 9, width)
    )
    left[0], right[0], right[1] = limit, limit, -limit
    assert compute_inner_products(left, right) == (
        (left.astype(object) @ right.astype(object).T).tolist(),
        n_primes,
    )


def test_max_residues_stay_exact_in_long_vectors():
    max_residues = np.full((1, 4097), 125)
    assert compute_inner_products(max_residues, -max_residues)[0] == [
        [-4097 * 125 * 125]
    ]


def test_rejects_int64_overflow_and_inverted_score_window():
    with pytest.raises(OverflowError):
        select_primes(np.full((1, 2), 2**31), np.full((1, 2), 2**31))
    with pytest.raises(ValueError):
        MiningConfig(low_percent=91)


def make_edge_case_embeddings() -> list[tuple]:
    """Return embeddings quantized to force score ties. A third share one vector, and a third share one label."""
    rng = random.Random(3)

    def random_vector(length: int = 6) -> list[float]:
        return [rng.randrange(-4, 5) / 200 for _ in range(length)]

    shared_vector = random_vector()
    rows = [
        (
            i,
            shared_vector if i % 3 == 0 else random_vector(),
            rng.choice([0, 0, 1, 2, 3, 4]),
        )
        for i in range(-20, 400)
    ]
    rows += [
        (500, None, 1),
        (510, random_vector(), None),
        (None, shared_vector, 0),
        (520, [], 1),
        (530, random_vector(2), 1),
    ]
    rows += [
        (540 + i, [*shared_vector[1:], invalid_value], 0)
        for i, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (550, random_vector(1500), 2),
        (551, [0.5] * 1500, 2),
        (560, shared_vector, 99),
        (570, [0.0] * 6, 0),
    ]
    rows += [
        (580, [0.02] * 6, 98),
        (581, [-0.02] * 6, 98),
        rows[30],
        rows[31],
        (20, random_vector(), 3),
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "block_values, may_broadcast", [(1 << 19, True), (30_000, False)]
)
def test_mining_matches_brute_force_across_block_sizes(
    spark, monkeypatch, block_values, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    rows = make_edge_case_embeddings()
    embeddings_df = (
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
        .withColumn("vector", lit("extra"))
        .repartition(3)
    )
    negatives_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 10 == 0, MiningConfig(block_values=block_values)
    )
    expected = brute_force.hard_negatives(rows, 10)
    assert len(expected) > 1000
    assert_same_rows(collect_rows(negatives_df), expected)


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [10.0], 0),
        *((10 + score, [float(score)], 1) for score in range(2, 11)),
    ]
    negatives_df = mine_hard_negatives(
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA),
        col("vec_id") == 0,
        MiningConfig(scale=1),
    )
    assert sorted(collect_rows(negatives_df)) == [
        (0, 1, 10 - score, 10 + score, 10, score) for score in range(9, 2, -1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 0)]])
def test_empty_input_or_no_anchors_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(
            make_documents_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0
        ).collect()
        == []
    )
