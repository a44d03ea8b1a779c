"""Tests for decontamination, licence detection and secret scanning. All credentials here are fake."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from importlib import resources

import pytest

from botsieve.llm.decontamination import mark_contamination
from botsieve.llm.license_scan import (
    find_licenses,
    longest_increasing_subsequence,
    patience_align,
)
from botsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from botsieve.llm.secret_scan import find_secrets
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_documents,
    collect_columns,
    random_text,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
HELD_OUT_SCHEMA = "doc_id BIGINT, text STRING, repository STRING, owner STRING"


@pytest.mark.parametrize("vocabulary", [50_000, 2])
def test_contamination_finds_every_shared_ngram(spark, vocabulary):
    item = random_text(1, 40, vocabulary)
    items = [(1, item), (1, item), (2, "Short, ITEM é"), (3, None), (4, "?!")]
    items += [(None, random_text(901, 15)), (5, "x"), (6, item)]
    excerpts = [
        " ".join(item.split()[start : start + size])
        for start in range(0, 30, 3)
        for size in (9, 10, 11, 25)
    ]
    texts = [
        f"{random_text(seed, 12, vocabulary)} {excerpt.upper()}; {random_text(seed, 3)}"
        for seed, excerpt in enumerate(excerpts, 10)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                item,
                replace_random_words(item, 1, 2),
                "a short-item é",
                "short item É",
            ]
        ),
        *edge_case_documents(),
    ]
    marked_df = mark_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    results = collect_columns(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(
        [(*row[:3], tuple(row[3])) for row in results],
        brute_force.measure_contamination(rows, items),
    )
    assert all(row[4] == (row[2] > 0) for row in results)


def test_contamination_runs_in_linear_time_with_repeated_hits_and_shared_prompt(spark):
    prompt = random_text(1, 14)
    items = [
        (-1, "needle"),
        *(
            (item_id, f"{prompt} {random_text(item_id + 10, 12)}")
            for item_id in range(3_000)
        ),
    ]
    rows = [
        (1, "needle x " * 40_000),
        (2, f"{prompt} and so on " * 2_000),
        (3, items[7][1]),
        (4, "clean"),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, items, ITEMS_SCHEMA)
    start_time = time.monotonic()
    results = collect_columns(
        mark_contamination(docs_df, benchmark_df),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "hit_spans",
    )
    assert time.monotonic() - start_time < 45
    assert_same_rows(
        [(*row[:3], tuple(row[3])) for row in results],
        brute_force.measure_contamination(rows, items),
    )
    assert {row[0]: len(row[4]) for row in results} == {1: 40_000, 2: 2_000, 3: 1, 4: 0}


def test_empty_benchmark_marks_nothing_as_contaminated(spark):
    marked_df = mark_contamination(
        make_documents_df(spark, [(1, "a b")]),
        make_documents_df(spark, [], ITEMS_SCHEMA),
    )
    assert collect_columns(marked_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_patience_align_preserves_anchor_order_and_aligns_gaps_recursively():
    assert longest_increasing_subsequence(list(enumerate([3, 0, 1, 9, 2]))) == [
        (1, 0),
        (2, 1),
        (4, 2),
    ]
    text = "moved the a x the y b the".split()
    template = "the a z the z b the moved".split()
    assert patience_align(text, template) == [(1, 0), (2, 1), (4, 3), (6, 5), (7, 6)]


def test_patience_align_matches_recursive_reference():
    for seed in range(200):
        template = random_text(seed, 40, 5 + seed % 30).split()
        text = [
            *random_text(-seed, 4, 30).split(),
            *replace_random_words(" ".join(template[20:] + template), seed, 8).split()[
                seed % 25 :
            ],
        ]
        assert patience_align(text, template) == brute_force.patience(text, template)


def test_identifies_full_license_texts_when_edited_truncated_or_concatenated(spark):
    files = (resources.files("botsieve.llm") / "licenses").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }
    cases = [(text, {name}) for name, text in texts.items()]
    for name, text in texts.items():
        terms = text.partition("END OF TERMS")[0]
        cases.append(
            (
                f"{random_text(1, 300)} {replace_random_words(terms, 1, len(terms.split()) // 25)} {random_text(2, 300)}",
                {name},
            )
        )
    similar_licenses = (
        "GPL-2.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "GPL-3.0",
        "GPL-3.0",
        "MPL-2.0",
    )
    cases += [
        (" ".join(texts[name] for name in similar_licenses), set(similar_licenses)),
        (texts["MPL-2.0"][:4_000], set()),
    ]
    matches_by_doc = dict(
        collect_columns(
            find_licenses(
                make_documents_df(spark, enumerate(text for text, _ in cases))
            ),
            "doc_id",
            "licenses",
        )
    )
    assert [
        {match["license"] for match in matches_by_doc[doc_id]}
        for doc_id in range(len(cases))
    ] == [names for _, names in cases]
    assert len(texts) > 10


def test_parses_spdx_tags_and_short_names_and_breaks_ties_alphabetically(spark):
    texts = [
        "é // SPDX-License-Identifier: MIT.",
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR CC-BY-4.0\nOR more",
        "Photo: CC BY-SA 3.0, SPDX-License-Identifier:",
        "Twin terms of use",
    ]
    duplicate_templates = [
        LicenseTemplate(name, texts[-1]) for name in ("Twin-B", "Twin-A")
    ]
    results = collect_columns(
        find_licenses(
            make_documents_df(spark, enumerate(texts)),
            [*TEMPLATES, *duplicate_templates],
        ),
        "doc_id",
        "licenses",
    )
    assert [
        [tuple(match.values())[:3] for match in matches]
        for _, matches in sorted(results)
    ] == [
        [("MIT", 4, 5)],
        [("GPL-2.0+", 3, 6), ("CC-BY-4.0", 11, 15)],
        [("CC-BY-SA-3.0", 1, 6)],
        [("Twin-A", 0, 4)],
    ]


def test_each_template_matches_only_its_own_license(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 40)} the of\n{template.text.upper()}\n{random_text(doc_id, 9)}",
        )
        for doc_id, template in enumerate(TEMPLATES)
    ]
    results = collect_columns(
        find_licenses(make_documents_df(spark, rows)), "doc_id", "licenses"
    )
    matches_by_doc = {
        doc_id: [
            (match["license"], match["start"], match["coverage"]) for match in matches
        ]
        for doc_id, matches in results
    }
    assert matches_by_doc == {
        doc_id: [(template.license, 42, 1.0)]
        for doc_id, template in enumerate(TEMPLATES)
    }


def test_detects_edited_licenses_without_false_positives(spark):
    mit = TEMPLATES[0].text
    rows = [
        (
            1,
            f"{random_text(1, 30_000)} {replace_random_words(mit, 1, 8)} All rights reserved.",
        ),
        (2, " ".join(mit.split()[:40])),
        (3, " ".join(reversed(mit.split()))),
        (
            4,
            "under the GNU General Public License, version 7, or under the beer license",
        ),
        *edge_case_documents(),
    ]
    results = collect_columns(
        find_licenses(make_documents_df(spark, rows)), "doc_id", "licenses"
    )
    [(doc_id, (edited_mit, notice))] = [row for row in results if row[1]]
    assert len(results) == len(rows) and doc_id == 1
    assert (edited_mit["license"], notice["license"]) == (
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    )
    assert 0.85 < edited_mit["coverage"] < 0.95


def test_base_secrets_match_regex_reference(spark):
    digest = "0123456789abcdef" * 2
    texts = [
        f"😀é token = \"{digest}\" and API_KEY':'AKIA{'Q7' * 6}' or AKIA{'Q' * 11}",
        f"token=secret: abcdefghi PassWd:short {digest[1:]} X{digest}{digest}g apikey=12345678",
        "toKen=abcdefgh ſecret=abcdefgh " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[1]),
        *edge_case_documents(),
    ]
    results = collect_columns(
        find_secrets(
            make_documents_df(
                spark, [(*row, None, None) for row in rows], HELD_OUT_SCHEMA
            )
        ),
        "doc_id",
        "secrets",
    )
    actual = [
        (doc_id, *((s["kind"], s["start"], s["end"]) for s in spans))
        for doc_id, spans in results
    ]
    assert_same_rows(
        actual,
        [(doc_id, *brute_force.find_base_secrets(text)) for doc_id, text in rows],
    )


def test_control_characters_and_adjacent_matches_do_not_shift_spans(spark):
    rng = random.Random(2)
    fragments = [
        *"\x00\x01\x02\\😀 ",
        "$1",
        "token=",
        "Secret: '",
        "madeup12",
        "AKIA" + "Q7" * 6,
        "ab" * 16,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(300)
    ]
    results = collect_columns(
        find_secrets(
            make_documents_df(
                spark, [(*row, None, None) for row in rows], HELD_OUT_SCHEMA
            )
        ),
        "text",
        "secrets",
    )
    for text, spans in results:
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "opaque"
        ]
        assert base_spans == brute_force.find_base_secrets(text)


def test_secret_span_covers_only_the_value(spark):
    body = "madeupkeybodyforthetest" * 2
    token = "glpat-madeupforthetest"
    text = f"é -----BEGIN TEST PRIVATE KEY-----\n{body}-----END {token}"
    [(spans,)] = collect_columns(
        find_secrets(
            make_documents_df(spark, [(1, text, "repo", "owner")], HELD_OUT_SCHEMA)
        ),
        "secrets",
    )
    assert [(span["kind"], text[span["start"] : span["end"]]) for span in spans] == [
        ("pem", body),
        ("vendor", token),
    ]


def test_detects_each_vendor_prefix_in_isolation(spark):
    prefixes = [
        "ghp_",
        "github_pat_",
        "glpat-",
        "xoxb-",
        "sk_live_",
        "rk_live_",
        "AIza",
    ]
    rows = [
        (doc_id, f"{prefix}madeupforthetest", "repo", "owner")
        for doc_id, prefix in enumerate(prefixes)
    ]
    for text, spans in collect_columns(
        find_secrets(make_documents_df(spark, rows, HELD_OUT_SCHEMA)), "text", "secrets"
    ):
        assert [(span["kind"], span["start"], span["end"]) for span in spans] == [
            ("vendor", 0, len(text))
        ]


def test_owner_count_separates_examples_from_live_credentials(spark):
    shared_secret = "Zq8Lm2Vx9Kp4Tn7Rw3Yb6Hc1"
    private_secret = "Gh5Jk8Mn2Pq4Rs7Tv9Wx3Yz6"
    rows = [
        (i, f"secret: tutorial99 {shared_secret}", f"repo{i}", f"owner{i}")
        for i in range(3)
    ]
    rows += [
        (10 + i, f"secret: k3Jx9Qw7 {private_secret}", f"repo{i}", "owner0")
        for i in range(20)
    ]
    rows += [(40, "password=aaaabbbb token=my-example-token", "repo0", "owner0")]
    spans_by_doc = dict(
        collect_columns(
            find_secrets(make_documents_df(spark, rows, HELD_OUT_SCHEMA)),
            "doc_id",
            "secrets",
        )
    )

    def get_verdicts(doc_id: int) -> list[tuple]:
        return [
            (span["kind"], span["verdict"], span["n_owners"], span["n_repositories"])
            for span in spans_by_doc[doc_id]
        ]

    assert get_verdicts(0) == [("assign", "example", 3, 3)]
    assert get_verdicts(10) == [("assign", "live", 1, 20), ("opaque", "live", 1, 20)]
    assert get_verdicts(40) == [("assign", "weak", 1, 1), ("assign", "example", 1, 1)]


def test_distinct_owner_and_repository_counts_match_set_reference(spark):
    rng = random.Random(1)
    rows = []
    repos_by_secret = defaultdict(set)
    for doc_id in range(300):
        values = [
            f"made-up-{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(4))
        ]
        owner, repository = rng.choice([None, *"abcdefgh"]), rng.choice([None, *"wxyz"])
        rows += [
            (doc_id, " ".join(f"secret={value}" for value in values), repository, owner)
        ] * rng.choice([1, 1, 2])
        for value in values:
            repos_by_secret[value].add((owner, repository))
    for text, spans in collect_columns(
        find_secrets(make_documents_df(spark, rows, HELD_OUT_SCHEMA)), "text", "secrets"
    ):
        repo_sets = [
            repos_by_secret[word.removeprefix("secret=")] for word in text.split()
        ]
        expected = [
            (len({owner for owner, _ in pairs}), len(pairs)) for pairs in repo_sets
        ]
        assert [
            (span["n_owners"], span["n_repositories"]) for span in spans
        ] == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [], HELD_OUT_SCHEMA)
    assert (
        mark_contamination(
            empty_df, make_documents_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert find_licenses(empty_df).collect() == find_secrets(empty_df).collect() == []
