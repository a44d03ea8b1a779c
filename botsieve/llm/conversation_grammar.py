"""Compute minimum-cost repairs for a batch of conversations by dynamic programming over a shared grammar.

Each turn is encoded as one letter: ``s``, ``u``, ``a`` or ``o`` (other) for its role, in upper case if it is truncated,
or ``x`` if it must be deleted. Re-Pair (Larsson and Moffat, 2000) compresses the encoded conversations into binary
rules. Every symbol has a min-plus transfer matrix with the cheapest edits between each pair of conversation states.
A rule's matrix is the product of its two symbols' matrices, so a substring shared by many conversations is solved once.

Each matrix entry stores its edit script as a rope, which is flattened only for the optimal entry. It also stores the
script's lexicographic rank within the matrix. No script for a substring is a prefix of another, so breaking ties on
the ranks of the two halves is equivalent to comparing the full scripts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
DISCARD, END = "x", "$"
LETTERS = f"suaoSUAO{DISCARD}{END}"

# State transitions. A valid conversation is empty, or has user/assistant pairs after an optional system turn.
_FOLLOWING = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but a truncated turn that is not deleted adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something: {self}")


class Path(NamedTuple):
    """A transfer matrix entry. ``rope`` is the edit script, stored as a string or a pair of ropes."""

    cost: int
    rank: int
    rope: str | tuple


TransferMatrix = dict[tuple[int, int], Path]


def build_re_pair_grammar(
    sequences: Sequence[Sequence[int]], first_rule_id: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Repeatedly replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the pair that each new symbol expands to, numbered from ``first_rule_id``, and the compressed sequences.
    """
    symbols = [
        None,
        *(symbol for sequence in sequences for symbol in (*sequence, None)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = [*range(1, len(symbols)), 0]
    pair_positions = defaultdict(set)
    dirty_pairs = set()
    heap = []
    rules = []

    def update_pair_index(pos: int, is_present: bool) -> None:
        pair = symbols[pos], symbols[next_pos[pos]]
        if None not in pair:
            (pair_positions[pair].add if is_present else pair_positions[pair].discard)(
                pos
            )
            dirty_pairs.add(pair)

    for pos in range(len(symbols)):
        update_pair_index(pos, True)
    while dirty_pairs or heap:
        while dirty_pairs:
            pair = dirty_pairs.pop()
            heapq.heappush(heap, (-len(pair_positions[pair]), pair))
        neg_count, pair = heapq.heappop(heap)
        if -neg_count < 2:
            break
        if -neg_count != len(pair_positions[pair]):
            continue
        for pos in sorted(pair_positions[pair]):
            if pos in pair_positions[pair]:
                for old_pair_pos in (prev_pos[pos], pos, next_pos[pos]):
                    update_pair_index(old_pair_pos, False)
                symbols[pos], next_pos[pos] = (
                    first_rule_id + len(rules),
                    next_pos[next_pos[pos]],
                )
                prev_pos[next_pos[pos]] = pos
                for new_pair_pos in (prev_pos[pos], pos):
                    update_pair_index(new_pair_pos, True)
        rules.append(pair)

    compressed_sequences, pos = [[] for _ in sequences], 0
    for compressed in compressed_sequences:
        while symbols[pos := next_pos[pos]] is not None:
            compressed.append(symbols[pos])
    return rules, compressed_sequences


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _min_cost_matrix(candidates: Iterable[tuple]) -> TransferMatrix:
    """Keep the cheapest ``(states, cost, sort_key, rope)`` per state pair. ``sort_key`` sorts like the edit script."""
    best = {}
    for states, cost, sort_key, rope in candidates:
        if states not in best or (cost, sort_key) < best[states][:2]:
            best[states] = cost, sort_key, rope
    ranks = {
        sort_key: rank
        for rank, sort_key in enumerate(
            sorted({sort_key for _, sort_key, _ in best.values()})
        )
    }
    return {
        states: Path(cost, ranks[sort_key], rope)
        for states, (cost, sort_key, rope) in best.items()
    }


def _candidate_edits(
    letter: str, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(edit, next_state, cost)`` for each valid edit of ``letter`` in ``state``."""
    if letter == END:
        yield from [("", DONE, 0)] * (state in (START, AFTER_ASSISTANT))
        return
    yield "D", state, costs.delete
    if letter != DISCARD:
        truncation_penalty = costs.truncated * letter.isupper()
        yield "R", _FOLLOWING[
            state, _expected_role(state)[0]
        ], costs.rerole + truncation_penalty
        if (state, letter.lower()) in _FOLLOWING:
            yield "K", _FOLLOWING[state, letter.lower()], truncation_penalty


def _letter_transfer_matrix(letter: str, costs: EditCosts) -> TransferMatrix:
    """Build one letter's matrix, including up to two insertions before it. A third would only form a cycle."""
    candidates = []
    for start_state in range(DONE):
        state = start_state
        for insertions in ("", "I", "II"):
            for edit, end_state, cost in _candidate_edits(letter, state, costs):
                edit_script = insertions + edit
                candidates.append(
                    (
                        (start_state, end_state),
                        len(insertions) * costs.insert + cost,
                        edit_script,
                        edit_script,
                    )
                )
            state = _FOLLOWING[state, _expected_role(state)[0]]
    return _min_cost_matrix(candidates)


def multiply(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product, which is the transfer matrix of the two substrings concatenated."""
    return _min_cost_matrix(
        (
            (left_start, right_end),
            left_path.cost + right_path.cost,
            (left_path.rank, right_path.rank),
            (left_path.rope, right_path.rope),
        )
        for (left_start, left_end), left_path in left.items()
        for (right_start, right_end), right_path in right.items()
        if left_end == right_start
    )


def compute_transfer_matrices(
    sequences: Sequence[str], costs: EditCosts
) -> list[TransferMatrix]:
    """Compute the matrix of each string of ``LETTERS`` using one shared grammar. The strings must be non-empty."""
    rules, compressed_sequences = build_re_pair_grammar(
        [[LETTERS.index(letter) for letter in sequence] for sequence in sequences],
        len(LETTERS),
    )
    matrices = [_letter_transfer_matrix(letter, costs) for letter in LETTERS]
    for left, right in rules:
        matrices.append(multiply(matrices[left], matrices[right]))
    return [
        reduce(multiply, (matrices[symbol] for symbol in compressed))
        for compressed in compressed_sequences
    ]


def flatten_rope(rope: str | tuple) -> str:
    """Flatten a rope of any depth into a string."""
    chunks, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            chunks.append(node)
        else:
            stack += reversed(node)
    return "".join(chunks)


def apply_edits(
    sequence: str, audit: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Apply the edit script ``audit`` and return ``(index, role)`` for each resulting turn.

    ``index`` is the turn's position in ``sequence``, or None if it was inserted. ``role`` is None if unchanged.
    """
    turns, index = [], 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            turns.append((None if edit == "I" else index, role))
            state = _FOLLOWING[state, (role or sequence[index].lower())[0]]
        index += edit != "I"
    return turns
