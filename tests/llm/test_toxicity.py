"""Tests for the toxicity model on held-out rows. The "abusive" texts are synthetic."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from botsieve.llm.factorization import FULL_PAIR_TERMS, FactorizationMachine
from botsieve.llm.toxicity import (
    TrainingConfig,
    hashed_terms,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    collect_columns,
    random_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize("neither, best_sum", [([""], 0.92), ([], 0.6)])
def test_learns_pairwise_interactions_that_linear_model_misses(
    spark, neither, best_sum
):
    """Each insult is toxic only when paired with its own group. If every text has both, no single term is predictive."""
    choose = random.Random(1).choice
    pairs = [
        (choose(["vile", "foul", *neither]), choose(["elves", "orcs", *neither]))
        for _ in range(2500)
    ]
    rows = [
        (doc_id, f"{random_text(doc_id, 15, 200)} {insult} {group}")
        for doc_id, (insult, group) in enumerate(pairs)
    ]
    true_labels = [int(pair in [("vile", "elves"), ("foul", "orcs")]) for pair in pairs]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_documents_df(
        spark, list(enumerate(true_labels))[:2000], LABELS_SCHEMA
    )

    def evaluate_accuracy(config: TrainingConfig) -> float:
        scored_df = score_toxicity(
            docs_df.filter("doc_id >= 2000"),
            train_toxicity_model(docs_df, labels_df, config),
        )
        return (
            sum(
                predicted == true_labels[doc_id]
                for doc_id, predicted in collect_columns(
                    scored_df, "doc_id", "predicted"
                )
            )
            / 500
        )

    assert (
        evaluate_accuracy(TrainingConfig()) > 0.99
        and evaluate_accuracy(TrainingConfig(terms_per_shard=12_000)) > 0.99
    )
    assert evaluate_accuracy(TrainingConfig(factors=0)) < best_sum


def test_scores_match_brute_force_sum_over_terms_and_pairs(spark):
    texts = [random_text(length, length, 150) for length in (0, 1, 2, 30, 200)]
    sample_normal = np.random.default_rng(1).normal
    vocabulary = np.unique(hashed_terms(pa.array(texts))[0]).astype(np.int64)
    models = [
        FactorizationMachine(
            sample_normal(),
            terms,
            sample_normal(0, 0.2, len(terms)),
            sample_normal(0, 0.1, (len(terms), 3)),
        )
        for terms in (vocabulary[::2], vocabulary[::3])
    ]

    def compute_reference_logit(model: FactorizationMachine, text: str) -> float:
        doc_terms = hashed_terms(pa.array([text]))[0].tolist()
        term_indices = [i for i, term in enumerate(model.terms) if term in doc_terms]
        interaction_sum = sum(
            model.vectors[a] @ model.vectors[b]
            for a, b in combinations(term_indices, 2)
        )
        return (
            model.bias
            + sum(model.weights[term_indices])
            + interaction_sum * FULL_PAIR_TERMS / max(len(doc_terms), FULL_PAIR_TERMS)
        )

    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), FactorizationMachine.average(models)
    )
    expected = [
        1
        / (
            1
            + math.exp(
                -sum(compute_reference_logit(model, text) for model in models) / 2
            )
        )
        for text in texts
    ]
    assert [
        score for _, score in sorted(collect_columns(scored_df, "doc_id", "score"))
    ] == pytest.approx(expected)


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (doc_id, random_text(doc_id, 20) + " Dunce" * (doc_id % 2))
        for doc_id in range(60)
    ] + [(70, random_text(70, 50_000) + " dunces")]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 0),
        (2, 0),
        (None, 1),
        (4, None),
        (900, 0),
        (903, 0),
        (5000, 1),
    ]
    docs_df = make_documents_df(spark, rows + edge_case_documents())
    model = train_toxicity_model(
        docs_df, make_documents_df(spark, labels, LABELS_SCHEMA)
    )
    scored_rows = collect_columns(score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scored_rows) == len(rows + edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.5} == {
        70,
        *range(1, 60, 2),
    }


def test_handles_empty_labels_and_documents(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    empty_df = make_documents_df(spark, [])
    model = train_toxicity_model(empty_df, make_documents_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_columns(score_toxicity(docs_df, model), "score", "predicted")
        == [(pytest.approx(1 / 3), 0)] * 2
    )
    assert score_toxicity(empty_df, model).collect() == []
