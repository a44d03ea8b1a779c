"""Main text extraction for web pages: merge each host's pages into a style tree and use it to prune boilerplate."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    inline,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from botsieve.llm.article import NodeStats, extract_article_text
from botsieve.llm.dom import Page
from botsieve.llm.frames import (
    join_results,
    join_sparse_results,
    row_key,
    materialize,
    unique_column_name,
)
from botsieve.llm.style_tree import build_style_tree
from botsieve.operators.joins import skew_join
from botsieve.session import resolve_work_folder
from botsieve.sources.tables import write_table
from botsieve.stores.files import Folder

_OUTLINE_SCHEMA = "story BIGINT, nodes ARRAY<STRUCT<node: BIGINT, style: BIGINT, n_chars: BIGINT, text: STRING>>"
_NODE_TYPE = pa.struct(
    [
        ("node", pa.int64()),
        ("style", pa.int64()),
        ("n_chars", pa.int64()),
        ("text", pa.string()),
    ]
)


def _hash_values(*values: object) -> int:
    return int.from_bytes(
        hashlib.blake2b("\0".join(map(str, values)).encode(), digest_size=8).digest(),
        signed=True,
    )


def _url_host() -> Column:
    return lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def node_path_hashes(page: Page, host: str | None) -> list[int]:
    """Return a hash of each node's path from the root, which identifies the node in its host's style tree."""
    paths = [_hash_values(host or "")]
    for node in page.nodes[1:]:
        paths.append(_hash_values(paths[node.parent], node.label))
    return paths


def _story_hash(page: Page, host: str) -> int:
    """Fingerprint a page by its title, headings and longest block, so that duplicates with different ads match."""
    texts = [text for _, text in page.blocks]
    if page.headings:
        texts = [
            page.title,
            max(texts, key=len),
            *(texts[block_idx] for block_idx in page.headings),
        ]
    return _hash_values(host, *texts)


def _build_outline(html: str | None, host: str) -> tuple:
    page = Page(html)
    node_texts = [[] for _ in page.nodes]
    for node_idx, text in page.blocks:
        node_texts[node_idx].append(text)
    nodes = zip(node_path_hashes(page, host), page.nodes, node_texts)
    return _story_hash(page, host), [
        (path, _hash_values(*node.style), node.n_chars, " ".join(texts))
        for path, node, texts in nodes
    ]


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return ``key, row, story, nodes`` for each page with a host. ``row`` is stable only once materialized."""

    @arrow_udf(_OUTLINE_SCHEMA)
    def build_outlines(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        outlines = [
            _build_outline(html.as_py(), host.as_py())
            for html, host in zip(htmls, hosts)
        ]
        return pa.array(
            outlines,
            pa.struct([("story", pa.int64()), ("nodes", pa.list_(_NODE_TYPE))]),
        )

    keyed_df = pages.select(
        row_key("page_id", "url", "html").alias("key"),
        "html",
        _url_host().alias("host"),
    )
    outlines_df = keyed_df.filter("host != ''").select(
        "key", build_outlines("html", "host").alias("found")
    )
    return outlines_df.select(
        "key", monotonically_increasing_id().alias("row"), "found.*"
    )


def merge_outlines(outlines: DataFrame) -> DataFrame:
    """Build the style tree from materialized outlines, deduplicated by story hash."""
    row_ranges = outlines.groupBy(col("story").alias("key")).agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    marked = join_sparse_results(
        outlines, col("story"), materialize(row_ranges.filter("first < last"))
    )
    return build_style_tree(
        marked.filter("first IS NULL OR first = row").select(inline("nodes"))
    )


def extract_main_text(pages: DataFrame, min_importance: float = 0.15) -> DataFrame:
    """Add ``text`` to ``page_id, url, html``: the article's text blocks in page order, joined by single spaces.

    A subtree of the article is pruned if its importance is below ``min_importance`` times that of the article.

    Null and empty pages produce empty text, and pages of any length or depth are parsed in full. A page without a host
    is processed on its own. Duplicate stories and rows count once towards the tree, and rows with null or duplicate
    ids get the text of their own page. Ties between candidate articles go to the first. An existing ``text`` column
    is replaced, all other columns pass through, and empty input gives an empty result.
    """
    scratch = Folder(
        pages.sparkSession, resolve_work_folder(pages.sparkSession, None, "pages")
    )
    outlines = write_table(
        outline_pages(pages), scratch / "outlines", {"compression": "zstd"}
    )
    tree = materialize(merge_outlines(outlines))
    stats_col = unique_column_name(pages, "figures")
    page_nodes = skew_join(
        outlines.select("key", explode("nodes.node").alias("node")), tree, ["node"]
    )
    stats_by_page = materialize(
        page_nodes.groupBy("key").agg(
            collect_set(struct(*tree.columns)).alias(stats_col)
        )
    )
    scratch.remove("outlines")

    @arrow_udf("string")
    def extract_texts(
        htmls: pa.Array, hosts: pa.Array, page_stats: pa.Array
    ) -> pa.Array:
        texts = []
        for html, host, rows in zip(htmls, hosts, page_stats):
            page, stats_by_path = Page(html.as_py()), {
                row.pop("node"): NodeStats(**row) for row in rows.as_py() or []
            }
            node_stats = [
                stats_by_path.get(path, NodeStats())
                for path in node_path_hashes(page, host.as_py())
            ]
            texts.append(extract_article_text(page, node_stats, min_importance))
        return pa.array(texts, pa.string())

    joined = join_results(pages, row_key("page_id", "url", "html"), stats_by_page)
    return joined.withColumn(
        "text", extract_texts("html", _url_host(), stats_col)
    ).drop(stats_col)
