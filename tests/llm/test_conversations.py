"""Test conversation repair against exhaustive search and a reference dynamic program. All chat turns are synthetic."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import translate

from botsieve.llm import conversation_grammar as grammar
from botsieve.llm.conversation_grammar import (
    DONE,
    END,
    START,
    EditCosts,
    build_re_pair_grammar,
    flatten_rope,
    compute_transfer_matrices,
)
from botsieve.llm.conversation_repair import repair_conversations, summarise_repairs
from botsieve.session import session_options
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_columns
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = (
    "user",
    "user",
    "user",
    "assistant",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
)


def make_conversation(conv_id: int | None, n_turns: int, seed: int) -> list[tuple]:
    """Generate turns with every fault type, and with gaps, ties and nulls in the turn numbers."""
    rng, rows = random.Random(seed), []
    for i in range(n_turns):
        texts = [
            f"Said {i}.",
            f"Said {i}!\r\n",
            f"Cut {i}. é",
            "Again?",
            "Wide. ",
            " \t",
            "",
            None,
        ]
        turn = rng.choices([2 * i, 2 * i + 1, 0, None], [10, 10, 1, 1])[0]
        row = (
            conv_id,
            turn,
            rng.choice(ROLES),
            rng.choices(texts, [8, 4, 4, 3, 1, 1, 1, 1])[0],
        )
        rows += [row] * rng.choices([1, 2], [12, 1])[0]
    return rows


def brute_force_min_edit(word: str) -> tuple[int, str]:
    """Return the minimum ``(cost, audit)`` over all edit scripts for ``word``, with up to two insertions per gap."""
    insertions = [
        ("", "", 0),
        ("I", "u", 3),
        ("I", "a", 3),
        ("II", "ua", 6),
        ("II", "au", 6),
    ]
    choices = [insertions]
    for symbol in word:
        penalty = 3 * symbol.isupper()
        keep_edits = [
            ("K", symbol.lower(), penalty),
            ("R", "u", 3 + penalty),
            ("R", "a", 3 + penalty),
        ]
        choices += [[("D", "", 4), *keep_edits * (symbol != "x")], insertions]
    scripts = (tuple(zip(*script)) for script in itertools.product(*choices))
    is_legal = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(edits))
        for edits, roles, costs in scripts
        if is_legal("".join(roles))
    )


def test_short_sequence_repairs_match_exhaustive_search():
    rng = random.Random(1)
    words = [
        "".join(word)
        for length in (0, 1, 2)
        for word in itertools.product("suaoSUAOx", repeat=length)
    ]
    words += ["".join(rng.choices("suaoSUAx", k=3)) for _ in range(25)]
    paths = [
        matrix[START, DONE]
        for matrix in compute_transfer_matrices(
            [word + END for word in words], EditCosts()
        )
    ]
    assert [(path.cost, flatten_rope(path.rope)) for path in paths] == [
        brute_force_min_edit(word) for word in words
    ]


def test_re_pair_grammar_round_trips_and_leaves_no_repeated_pairs():
    rng = random.Random(2)
    sequences = [rng.choices(range(3), k=rng.randrange(60)) for _ in range(80)] + [
        [1] * 1000,
        [],
    ]
    rules, compressed = build_re_pair_grammar(sequences, 3)

    def expand(symbol: int) -> list[int]:
        return (
            [symbol]
            if symbol < 3
            else [leaf for child in rules[symbol - 3] for leaf in expand(child)]
        )

    assert [
        [leaf for symbol in sequence for leaf in expand(symbol)]
        for sequence in compressed
    ] == sequences
    pairs = [pair for sequence in compressed for pair in itertools.pairwise(sequence)]
    assert len(pairs) == len(set(pairs))


def test_transfer_matrices_are_reused_for_common_substrings(monkeypatch):
    calls, original_multiply = [], grammar.multiply
    monkeypatch.setattr(
        grammar,
        "multiply",
        lambda left, right: calls.append(1) or original_multiply(left, right),
    )
    words = [f"s{'ua' * (500 + extra)}x{'ua' * extra}{END}" for extra in range(20)]
    assert {
        matrix[START, DONE].cost
        for matrix in compute_transfer_matrices(words, EditCosts())
    } == {4}
    assert len(calls) < sum(map(len, words)) / 100


def test_repairs_example_conversation_with_default_and_custom_costs(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Well"),
        ("assistant", " "),
    ]
    rows = [(1, 2 * i, *turn) for i, turn in enumerate([*messages, ("user", "Bye!")])]
    [repair] = repair_conversations(
        make_documents_df(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert (
        repair.gaps,
        repair.blank,
        repair.duplicate,
        repair.truncated,
        repair.illegal,
    ) == (5, 1, 1, 1, 2)
    assert (repair.cost, repair.audit) == (15, "KKDDDR")
    assert [tuple(message) for message in repair.messages] == [
        (0, "system", "Be brief."),
        (2, "user", "Hi."),
        (10, "assistant", "Bye!"),
    ]
    [lenient] = repair_conversations(
        make_documents_df(spark, rows, TURNS_SCHEMA), EditCosts(insert=1, truncated=0)
    ).collect()
    assert (lenient.audit, tuple(lenient.messages[-1])) == (
        "KKDIKDIKI",
        (None, "assistant", ""),
    )


@pytest.mark.parametrize("part_bytes", [4 << 20, 9_000])
def test_edge_case_repairs_match_reference_regardless_of_part_size(spark, part_bytes):
    rows = [
        row
        for seed in range(150)
        for row in make_conversation(seed, 1 + seed % 12, seed)
    ]
    rows += [
        *make_conversation(900, 600, 900),
        *make_conversation(None, 40, 901),
        *[(902, 1, "user", "Flood.")] * 300,
    ]
    rows += [
        (903, -(2**63), "user", "x" * 300_000),
        (903, 2**63 - 1, "assistant", "Long. " * 50_000),
    ]
    turns = make_documents_df(
        spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
    ).repartition(4)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repairs = repair_conversations(turns, part_bytes=part_bytes).persist()
        assert_same_rows(
            collect_rows(summarise_repairs(repairs)),
            brute_force.conversation_repairs(rows),
        )
    longest = max(collect_columns(repairs, F.length(translate("audit", "I", ""))))
    repairs.unpersist()
    assert longest[0] <= part_bytes // 1024


def test_empty_input_returns_no_rows_and_zero_edit_cost_raises(spark):
    assert (
        summarise_repairs(
            repair_conversations(make_documents_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
