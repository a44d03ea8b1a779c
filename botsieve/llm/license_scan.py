"""Licence detection by aligning texts with templates using patience diff.

Words that occur exactly once in both a passage and a template are anchors. The longest increasing subsequence of
anchors is aligned first, then the gaps between them are aligned recursively, as common words become unique within a
gap. Coverage is the fraction of template words that are aligned.

Few words are unique in a long text, so candidate passages are first located by the word trigrams (seeds) they share
with a template. A licence that is only mentioned within another is not reported, because the longer match wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from botsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from botsieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    ngram_hashes,
    lookup_hashes,
    iter_text_slices,
)

SEED_WORDS = 3

_SPDX_TAG = re.compile(
    rb"SPDX-License-Identifier:([ \t(]*[\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*)"
)
_SPDX_NAME = re.compile(
    rb"\b(?:AND|OR|WITH[ \t(]+[\w.+-]+)\b(?!-)|([A-Za-z0-9](?:[\w.+-]*[A-Za-z0-9+])?)"
)
_MATCHES = (
    "array<struct<license: string, start: bigint, end: bigint, coverage: double>>"
)
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("coverage", pa.float64()),
    ]
)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` that increases in the second element, using patience sorting."""
    top_values, top_indices, predecessors = [], [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(top_values, value)
        predecessors.append(top_indices[pile - 1] if pile else None)
        top_values[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]
    subsequence = []
    index = top_indices[-1] if pairs else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(words: Sequence, start: int, end: int) -> dict:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def patience_align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the ``(text, template)`` index pairs of aligned words, increasing in both sequences."""
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and tmpl_lo > 0
            and text[text_lo] == template[tmpl_lo]
        ):
            aligned.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi < len(template)
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            aligned.append((text_hi, tmpl_hi))
        text_pos, tmpl_pos = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, tmpl_lo, tmpl_hi)
        anchors = longest_increasing_subsequence(
            [
                (pos, tmpl_pos[word])
                for word, pos in text_pos.items()
                if word in tmpl_pos
            ]
        )
        aligned += anchors
        if anchors:
            bounds = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


class _HashedTemplate:
    """A licence template stored as word hashes, with seed n-grams for locating candidate passages."""

    def __init__(self, template: LicenseTemplate) -> None:
        words = TokenizedTexts(
            pa.array([template.text, template.telling]), ALPHANUMERIC_TRANSLATION
        )
        hashes, required_hashes = np.split(words.hashes(), [words.first[1]])
        if len(hashes) < SEED_WORDS:
            raise ValueError(f"A template needs at least {SEED_WORDS} words")
        self.license = template.license
        self.words = hashes.tolist()
        self.telling = set(required_hashes.tolist())
        seeds, positions, counts = np.unique(
            ngram_hashes(hashes, SEED_WORDS), return_index=True, return_counts=True
        )
        # Keep only the least frequent trigrams, since a repeated one has an ambiguous position in the template.
        self.seeds = seeds[counts == counts.min()]
        self.seed_places = positions[counts == counts.min()]

    def passages(
        self,
        positions: np.ndarray,
        ngrams: np.ndarray,
        words: TokenizedTexts,
        min_coverage: float,
    ) -> Iterator[tuple]:
        """Yield ``text_idx, start, end`` wherever enough seed hits imply roughly the same template start offset."""
        hits, seed_idx = lookup_hashes(self.seeds, ngrams)
        if not len(hits):
            return
        text_indices = words.owners(positions[hits])
        offsets = positions[hits] - self.seed_places[seed_idx]
        tolerance = max(1, round(len(self.words) * (1 - min_coverage)))
        min_hits = max(1, (len(self.seeds) - SEED_WORDS * tolerance) // 2)
        order = np.lexsort((offsets, text_indices))
        text_indices = text_indices[order]
        offsets = offsets[order]
        boundaries = (
            np.flatnonzero(
                (np.diff(offsets) > tolerance) | (np.diff(text_indices) != 0)
            )
            + 1
        )
        for run_start, run_end in zip([0, *boundaries], [*boundaries, len(offsets)]):
            if run_end - run_start >= min_hits:
                text_idx = text_indices[run_start]
                start = offsets[run_start] - tolerance
                end = offsets[run_end - 1] + len(self.words) + tolerance
                yield text_idx, max(start, words.first[text_idx]), min(
                    end, words.first[text_idx + 1]
                )


def _resolve_overlaps(matches: list[tuple]) -> list[tuple]:
    """Drop matches that are at least half covered by better ones, ranking by aligned words minus mismatches."""
    selected, covered = [], set()
    for _, license_id, start, end, coverage in sorted(matches):
        if 2 * len(covered.intersection(range(start, end))) < end - start:
            covered.update(range(start, end))
            selected.append((license_id, start, end, coverage))
    return sorted(selected, key=lambda match: match[1])


def _find_spdx_matches(words: TokenizedTexts, text_idx: int) -> Iterator[tuple]:
    """Yield a top-priority match for each licence identifier in a text's SPDX tags, skipping ``WITH`` exceptions."""
    for tag in _SPDX_TAG.finditer(
        words.raw, words.text_starts[text_idx], words.text_starts[text_idx + 1] - 1
    ):
        for name in _SPDX_NAME.finditer(words.raw, *tag.span(1)):
            if name[1]:
                yield -np.inf, name[1].decode(), *(
                    np.searchsorted(words.starts, name.span()) - words.first[text_idx]
                ), 1.0


def _scan_texts(
    texts: pa.Array,
    templates: Sequence[_HashedTemplate],
    all_seeds: np.ndarray,
    min_coverage: float,
) -> list[list]:
    words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
    hashes = words.hashes()
    starts = words.windows(SEED_WORDS)
    ngrams = ngram_hashes(hashes, SEED_WORDS)[starts]
    seed_hits, _ = lookup_hashes(all_seeds, ngrams)
    matches = [
        list(_find_spdx_matches(words, text_idx)) for text_idx in range(len(texts))
    ]
    for template in templates:
        for text_idx, start, end in template.passages(
            starts[seed_hits], ngrams[seed_hits], words, min_coverage
        ):
            aligned = patience_align(hashes[start:end].tolist(), template.words)
            coverage = len(aligned) / len(template.words)
            if coverage >= min_coverage and template.telling <= {
                template.words[pos] for _, pos in aligned
            }:
                offset = int(start - words.first[text_idx])
                match_start = offset + aligned[0][0]
                match_end = offset + aligned[-1][0] + 1
                mismatches = (
                    len(template.words) + match_end - match_start - 2 * len(aligned)
                )
                matches[text_idx].append(
                    (
                        mismatches - len(aligned),
                        template.license,
                        match_start,
                        match_end,
                        coverage,
                    )
                )
    return [_resolve_overlaps(text_matches) for text_matches in matches]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``licenses``: ``license, start, end, coverage`` for each passage that reaches ``min_coverage``, in order.

    Matching ignores case and punctuation, and ``start, end`` are word offsets. Each identifier in an SPDX tag is also
    reported verbatim as a match. Use ``load_templates`` to load additional licences from a directory.

    Null and empty texts have no matches, and texts of any length are scanned in full. Ties between templates are
    broken by licence name. Only ``text`` is read, so null ids and duplicate rows need no special handling. An existing
    ``licenses`` column is replaced, all other columns pass through, and empty input gives an empty result.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1")
    hashed_templates = [_HashedTemplate(template) for template in templates]
    all_seeds = np.unique(
        np.concatenate(
            [np.empty(0, np.uint64), *(template.seeds for template in hashed_templates)]
        )
    )

    @arrow_udf(_MATCHES)
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [
            matches
            for chunk in iter_text_slices(texts)
            for matches in _scan_texts(chunk, hashed_templates, all_seeds, min_coverage)
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    return docs.withColumn("licenses", scan_batch("text"))
