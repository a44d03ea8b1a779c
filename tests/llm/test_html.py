"""Tests for main text extraction on synthetic HTML pages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from botsieve.llm import style_tree
from botsieve.llm.article import NodeStats, extract_article_text
from botsieve.llm.blocks import MessageRouter, unpack_columns
from botsieve.llm.dom import Page
from botsieve.llm.frames import materialize
from botsieve.llm.html_extraction import (
    extract_main_text,
    merge_outlines,
    node_path_hashes,
    outline_pages,
)
from tests.llm.corpus import make_documents_df, collect_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiklmnost", k=6)) for _ in range(12))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<title>t</title><script>a='</p>'</SCRIPT><!-- <p>x --><p>a<b>b</b>\n c<br>d<p>e",
            ["ab c d", "e"],
        ),
        (
            "<p title='a>b'>&lt;i&gt; &amp;amp; &#233; 1 < 2</p><p>cut <a hr",
            ["<i> &amp; é 1 < 2", "cut"],
        ),
        (
            "<ul><li>a<li>b</ul></div></p>c<p>d <span class=ad>buy</span>e",
            ["a", "b", "c", "d e"],
        ),
        ("<div>a <button>b <div>c</div></button> d</div>", ["b", "c", "a d"]),
    ],
)
def test_parses_malformed_html_into_ordered_blocks(html, blocks):
    assert [text for _, text in Page(html).blocks] == blocks


def test_learns_host_template_without_semantic_markup(spark):
    def make_page(seed: int) -> str:
        article = (
            f"<h1>{sentence(seed)}</h1><p>{sentence(seed + 100)}</p><p>Often said.</p>"
        )
        inset = f"<div class=zq>{sentence(-1)} Issue {seed}.</div><table><tr><td>{sentence(seed + 200)}</table>"
        return f"<div>{sentence(-2)}</div><div>{article}{inset}</div><div>{sentence(-3)}</div>"

    rows = [
        (seed, f"https://Site.example/{seed}", make_page(seed))
        for seed in range(10, 16)
    ]
    rows += [(20 + i, "https://site.example/copy", make_page(10)) for i in range(40)]
    rows += [(99, "//lone.example", make_page(10))]
    texts = dict(
        collect_columns(
            extract_main_text(make_documents_df(spark, rows, PAGES_SCHEMA)),
            "page_id",
            "text",
        )
    )
    for seed in range(10, 16):
        assert (
            texts[seed]
            == f"{sentence(seed)} {sentence(seed + 100)} Often said. {sentence(seed + 200)}"
        )
    assert texts[20] == texts[10]
    assert sentence(-1) in texts[99]


def test_removes_page_specific_boilerplate_by_markup_and_handles_edge_cases(spark):
    def make_page(seed: int) -> str:
        boilerplate = (
            f"<header><h1>Site</h1></header><div><a href=/>Home</a> <a href=/x>{sentence(seed + 1)}</a></div>"
            f"<div class='adSlot'>{sentence(seed + 2)}</div><form>Search</form><p hidden>Hidden</p>"
        )
        comments = f"<section id=comments><article>{sentence(seed + 3) * 9}</article></section>"
        title = f"<header><h1>{sentence(seed + 5)}</h1></header>"
        article = f"<article>{title}<p>{sentence(seed) * 12}</p>{comments}</article>"
        return f"<div class=with-sidebar>{boilerplate}<main>{article}</main><footer>{sentence(seed + 4)}</footer></div>"

    page_specs = [
        (1, "http://a.example/", 10),
        (1, "http://a.example/", 20),
        (None, None, 30),
        (2, "?", 40),
    ]
    cases = [
        (page_id, url, make_page(seed), f"{sentence(seed + 5)} {sentence(seed) * 12}")
        for page_id, url, seed in page_specs
    ]
    cases += [
        cases[0],
        (3, "http://a.example/", None, ""),
        (None, None, "", ""),
        (4, "", "<nav>Menu</nav>", ""),
    ]
    cases += [
        (
            5,
            "http://b.example/",
            "<div>" * 20_000 + "deep " * 50_000,
            ("deep " * 50_000).strip(),
        )
    ]
    extracted_df = extract_main_text(
        make_documents_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    actual = collect_columns(extracted_df, "page_id", "url", "html", "text", "figures")
    assert_same_rows(actual, [(*case, "extra") for case in cases])


TITLE = "A title"
LEAD = sentence(1)
BODY = " ".join(map(sentence, range(2, 8)))
NOISE = sentence(9)
STORY = f"<p>{LEAD}</p><p>{BODY}</p>"
WHOLE = f"{TITLE} {LEAD} {BODY}"
MENU_HTML = "<a href=/>Home</a> <a href=/about>About us</a>"
SINGLE_PAGE_CASES = {
    "topic in a class": (
        f"<div>{MENU_HTML}</div><article class='post tag-social-media'><h2>{TITLE}</h2>{STORY}",
        WHOLE,
    ),
    "longer comments": (
        f"<div class='post has-comments'><h1>{TITLE}</h1>{STORY}</div><div id=comments><p>{NOISE * 40}</div>",
        WHOLE,
    ),
    "a name that the prose overrules": (
        f"<h1>{TITLE}</h1><div class=comment>{STORY}</div><div>{MENU_HTML}</div>",
        WHOLE,
    ),
    "a page within a form": (
        f"<form><nav>{MENU_HTML}</nav><div><h1>{TITLE}</h1>{STORY}</div><footer>{NOISE}</form>",
        WHOLE,
    ),
    "parts with telling names": (
        f"<article><h1>{TITLE}</h1>{STORY}<section id=related-work><p>Earlier.</section>"
        "<h2 id=market-share>Share</h2><ul><li><a href=/1>Cited one</a><li><a href=/2>Cited two</a></ul>"
        f"<div class=related-posts>{NOISE}</div><div class=ad-leaderboard>{NOISE}</div></article>",
        f"{WHOLE} Earlier. Share Cited one Cited two",
    ),
    "header and unnamed comments in main": (
        f"<main><header><h1>Site</h1><p>Its motto</header><div class=a><h2>{TITLE}</h2>{STORY}</div>"
        f"<div class=b>{f'<div class=c><p>{NOISE}</div>' * 20}</div></main>",
        WHOLE,
    ),
    "story directly in main": (
        f"<main><header>Site</header><h1>{TITLE}</h1>{STORY}<div><h3>2 responses</h3><p>{NOISE}</div></main>",
        WHOLE,
    ),
    "sections without an article": (
        f"<div>{NOISE}</div><div><header><h1>{TITLE}</h1></header><section>{LEAD}</section><section>{BODY}</section>"
        f"<table><tr><th>Price<td>3</table></div><div>{NOISE}</div>",
        f"{WHOLE} Price 3",
    ),
    "paragraphs without a title": (
        f"<div>{MENU_HTML}</div><div class=p>{LEAD}</div><div class=p>{BODY}",
        f"{LEAD} {BODY}",
    ),
    "a table for layout": (
        f"<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{STORY}<td>{NOISE}</table>",
        WHOLE,
    ),
    "an empty article": (
        f"<div class=ad>{NOISE}</div><article></article><footer>{NOISE}</footer>",
        "",
    ),
    "the first of equals": (
        f"<article>{LEAD}</article><article>{NOISE}</article>",
        LEAD,
    ),
}


@pytest.mark.parametrize("name", SINGLE_PAGE_CASES)
def test_extracts_full_article_without_boilerplate_from_single_page(name):
    html, expected = SINGLE_PAGE_CASES[name]
    page = Page(html)
    assert extract_article_text(page, [NodeStats()] * len(page.nodes), 0.15) == expected


def make_site_pages() -> list[tuple[str, str, str]]:
    """Return ``(host, html, article)`` tuples for three hosts where markup alone cannot identify the article."""
    pages = []
    for n in range(5):
        story = f"{sentence(n)} {sentence(n + 50)}"
        terms = " ".join(map(sentence, range(-20, 0)))
        lead = f"Revenue rose {n + 3} percent to {100 + n} million."
        prices = f"<table><tr><th>Item<th>Price<tr><td>Tea<td>{n}.50</table>"
        report_html = f"<h1>Report {n}</h1><p class=lead>{lead}</p><p>{story}</p>{prices}<p class=q>{sentence(-30)}</p>"
        pages.append(
            (
                "figures.example",
                f"<article>{report_html}",
                f"Report {n} {lead} {story} Item Price Tea {n}.50",
            )
        )
        short_article = story if n else "Brief."
        sections = [
            MENU_HTML,
            sentence(n + 70)[:20],
            short_article,
            f"{terms} Page {n}.",
        ]
        pages.append(
            (
                "plain.example",
                "".join(f"<div>{section}</div>" for section in sections),
                short_article,
            )
        )
        misleading_html = f"<article><p>{sentence(-40) * 3}</article><div class=x><h2>Day {n}</h2><p>{story}</div>"
        pages.append(("misleading.example", misleading_html, f"Day {n} {story}"))
    return pages


def test_style_tree_finds_articles_missed_by_markup_and_keeps_text_with_varying_numbers(
    spark,
):
    rows = [
        (i, f"//{host}/", html) for i, (host, html, _) in enumerate(make_site_pages())
    ]
    rows += [(100 + i, None, html) for i, _, html in rows]
    texts = dict(
        collect_columns(
            extract_main_text(make_documents_df(spark, rows, PAGES_SCHEMA)),
            "page_id",
            "text",
        )
    )
    for i, (_, _, article) in enumerate(make_site_pages()):
        assert texts[i] == article != texts[100 + i]


def test_node_entropies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(style_tree, "CHARS_PER_SLOT", 100)
    monkeypatch.setattr(style_tree, "FAN_OUT", 3)
    rng = random.Random(1)
    pages = [page[:2] for page in make_site_pages()]
    occurrences_by_path = defaultdict(list)
    for n in range(30):
        words = " ".join(
            rng.choices("a B c d e f g h".split(), range(1, 9), k=rng.randrange(1, 30))
        )
        pages.append(
            (
                "varied.example",
                f"<div><p>{words} {n}</p>{'<ul><li>x</ul>' * (n % 3 == 0)}</div>",
            )
        )
    for host, html in pages:
        page = Page(html)
        for node_index, path in enumerate(node_path_hashes(page, host)):
            text = " ".join(
                text for owner_index, text in page.blocks if owner_index == node_index
            )
            occurrences_by_path[path].append(
                (
                    tuple(page.nodes[node_index].style),
                    Counter(re.findall("[a-z0-9]+", text.lower())),
                )
            )

    def entropy(counts: list[int], base: int) -> float:
        return -sum(
            count / sum(counts) * math.log(count / sum(counts), base)
            for count in counts
            if count
        )

    rows = [(i, f"//{host}/", html) for i, (host, html) in enumerate(pages + pages[:7])]
    tree_df = merge_outlines(
        materialize(
            outline_pages(make_documents_df(spark, rows, PAGES_SCHEMA).repartition(4))
        )
    )
    actual = {
        node: stats
        for node, *stats in collect_columns(
            tree_df, "node", "n_styles", "presentation", "content"
        )
    }
    assert actual.keys() == occurrences_by_path.keys()
    for path, occurrences in occurrences_by_path.items():
        style_counts, word_totals = Counter(style for style, _ in occurrences), sum(
            (word_counts for _, word_counts in occurrences), Counter()
        )
        weighted_entropy = sum(
            n
            * entropy(
                [word_counts[word] for _, word_counts in occurrences], len(occurrences)
            )
            for word, n in word_totals.items()
        )
        expected = [
            len(style_counts),
            entropy(list(style_counts.values()), len(occurrences)),
            1 - weighted_entropy / max(word_totals.total(), 1),
        ]
        assert actual[path] == pytest.approx(expected, abs=1e-4)


def test_word_counts_from_one_large_task_are_balanced_across_relays():
    router = MessageRouter(70, 64)
    relay_loads = Counter()
    texts = [" ".join(map(sentence, range(i, i + 20))) for i in range(200)]
    batches = [
        pa.record_batch({"node": [5], "text": [text], "n_slots": [70], "task": [0]})
        for text in texts
    ]
    for message_batch in style_tree._emit_word_counts(router, iter(batches)):
        relay_loads.update(
            {
                message["receiver"]: unpack_columns(message["packed"], 6).shape[1]
                for message in message_batch.to_pylist()
            }
        )
    assert max(relay_loads.values()) < 2.5 * relay_loads.total() / router.size


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGES_SCHEMA)).collect() == []
