"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

Rows = list[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def remove_repeated_ngrams(rows: Rows, window: int) -> list[tuple]:
    """Remove n-grams that occur under a smaller id. Return ``(doc_id, n_words, n_removed, remaining text)`` per row."""
    first_doc_id = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for ngram in word_ngrams(split_words(text), window):
            first_doc_id.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            []
            if doc_id is None
            else [
                i
                for i, ngram in enumerate(word_ngrams(words, window))
                if first_doc_id[ngram] < doc_id
            ]
        )
        removed = {start + offset for start in starts for offset in range(window)}
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return result


def select_canonical_documents(rows: Rows, groups: list) -> list[tuple]:
    """Return ``(doc_id, keep_id, group_size, kept)`` for each row, given each row's duplicate group."""
    members = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups):
        members[group].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
        for ids in members.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    ]


def collapse_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def group_near_duplicates(
    rows: Rows, threshold: float = 0.8, floor: float = 0.5
) -> list[int]:
    """Return each row's connected component, comparing all pairs by weighted Jaccard similarity."""
    doc_words = [split_words((text or "").lower()) for _, text in rows]
    bags = [Counter(word_ngrams(words, 5) or [tuple(words)]) for words in doc_words]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    scale = math.log(max(len(rows), 3) / 2)
    idf = {
        s: round(1000 * (1 - (1 - floor) * math.log(max(n, 2) / 2) / scale))
        for s, n in doc_freq.items()
    }
    totals = [sum(n * idf[shingle] for shingle, n in bag.items()) for bag in bags]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        shared = bags[a].keys() & bags[b].keys()
        intersection = sum(
            min(bags[a][shingle], bags[b][shingle]) * idf[shingle] for shingle in shared
        )
        if intersection / (totals[a] + totals[b] - intersection) >= threshold:
            groups = [groups[a] if group == groups[b] else group for group in groups]
    return groups


def measure_contamination(rows: Rows, items: Rows, window: int = 10) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, matched benchmark item ids)`` for each row."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in word_ngrams(words, min(window, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    result = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        ngram_sizes = {len(ngram) for ngram in ngram_index}
        matches = [
            (i, ngram)
            for n in ngram_sizes
            for i, ngram in enumerate(word_ngrams(words, n))
            if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            item_id for _, ngram in matches for item_id in ngram_index[ngram]
        } - {None}
        result.append((doc_id, len(words), len(hit_positions), tuple(sorted(item_ids))))
    return result


def find_base_secrets(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret value (the full match if ``whole``), ordered by start, then kind."""
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _find_min_cost_repair(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Return ``(cost, audit, lines)`` for ``(role, text, fault)`` turns, tracking the best full path per last role."""
    allowed_next = {"": "su", "s": "u", "u": "a", "a": "u"}
    best_paths = {"": (0, "", ())}

    def apply_edits(edits: list[tuple], next_paths: dict) -> dict:
        for state, (cost, audit, lines) in best_paths.items():
            for edit, edit_cost, role, text in edits:
                if role is None or (role and role[0] in allowed_next[state]):
                    path = (
                        cost + edit_cost,
                        audit + edit,
                        lines if role is None else (*lines, f"{role}:{text}"),
                    )
                    next_state = state if role is None else role[0]
                    next_paths[next_state] = min(next_paths.get(next_state, path), path)
        return next_paths

    for turn in [*turns, None]:
        for _ in range(2):
            best_paths = apply_edits(
                [("I", 3, role, "") for role in ("user", "assistant")], dict(best_paths)
            )
        if turn:
            role, text, fault = turn
            penalty = 3 * (fault == "truncated")
            keep_edits = [
                ("K", penalty, role, text),
                ("R", 3 + penalty, "user", text),
                ("R", 3 + penalty, "assistant", text),
            ]
            best_paths = apply_edits(
                [("D", 4, None, None), *keep_edits * (fault in (None, "truncated"))], {}
            )
    return min(best_paths[state] for state in ("", "a"))


def conversation_repairs(rows: list[tuple]) -> list[tuple]:
    """Return ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, checksum)`` for each conversation."""
    conversations, result = defaultdict(list), []
    for conv_id, turn, *message in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn or 0,
                *(" " if field is None else field for field in message),
            )
        )
    for conv_id, conv_rows in conversations.items():
        turns, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            stripped = "".join(split_words(text))
            faults = {
                "blank": not stripped,
                "duplicate": (role, text) in seen,
                "truncated": stripped[-1:] not in ".!?",
            }
            turns.append(
                (
                    role,
                    text,
                    next((name for name, detected in faults.items() if detected), None),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for is_numbered, turn, *_ in conv_rows if is_numbered}
        gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        counts = [
            sum(fault == name for *_, fault in turns)
            for name in ("blank", "duplicate", "truncated")
        ]
        illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, lines = _find_min_cost_repair(turns)
        checksum = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        result.append((conv_id, gaps, *counts, illegal, cost, audit, checksum))
    return result


def hard_negatives(
    rows: list[tuple], anchor_step: int, scale: int = 256
) -> list[tuple]:
    """Mine hard negatives from ``(vec_id, embedding, label)`` rows. Anchor ids are the multiples of ``anchor_step``."""
    valid_rows = [
        (vec_id, tuple(math.floor(scale * value) for value in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    result = []
    for anchor_id, anchor, anchor_label in {
        row for row in valid_rows if row[0] % anchor_step == 0
    }:
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            result += [
                (anchor_id, positive_id, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(negatives[:10], 1)
            ]
    return result


def patience(text: list, template: list) -> list[tuple[int, int]]:
    """Align ``text`` to ``template`` by recursive patience diff, with a quadratic search for the longest anchor chain."""

    def align(left: range, right: range) -> list[tuple[int, int]]:
        if left and right and right.start > 0 and text[left[0]] == template[right[0]]:
            return [(left[0], right[0]), *align(left[1:], right[1:])]
        if (
            left
            and right
            and right.stop < len(template)
            and text[left[-1]] == template[right[-1]]
        ):
            return [*align(left[:-1], right[:-1]), (left[-1], right[-1])]
        matches = [(a, b) for a in left for b in right if text[a] == template[b]]
        chains = [[]]
        for a, b in (
            pair
            for pair in matches
            if sum(text[other] == text[pair[0]] for other, _ in matches) == 1
        ):
            chains.append(
                [
                    *max(
                        (c for c in reversed(chains) if not c or c[-1][1] < b), key=len
                    ),
                    (a, b),
                ]
            )
        anchors = max(reversed(chains), key=len)
        bounds = (
            [(left.start - 1, right.start - 1), *anchors, (left.stop, right.stop)]
            if anchors
            else []
        )
        gaps = [
            align(range(a + 1, c), range(b + 1, d))
            for (a, b), (c, d) in pairwise(bounds)
        ]
        return sorted([*anchors, *(pair for gap in gaps for pair in gap)])

    return align(range(len(text)), range(len(template)))
