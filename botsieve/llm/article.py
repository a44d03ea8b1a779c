"""Remove boilerplate from a page using per-node statistics from the style tree.

Importance is aggregated bottom-up. The subtree with the most important prose is selected as the article, and its
much less important subtrees are pruned. Markup is only used as a prior that scales these scores. It is needed because
entropy cannot distinguish an article from comments or ads that differ on every page, and gives no signal for a single page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from botsieve.llm.dom import CONTAINER_TAGS, DOUBTFUL, NAMED_ASIDE, Page

ATTENUATION = 0.9
DECLARED_WEIGHT = 8
TITLE_WEIGHT = 4
# An element marked up as an aside can only be the article if it contains the title or at least this much prose.
MIN_STORY_CHARS = 300

_HEADING_LEVEL_WEIGHTS = {1: 1.0, 2: 0.15, 3: 0.05}
_MIN_TITLE_SCORE = 0.012
# Lower bound on the importance of text shared by all pages, so that such nodes are still ranked by size.
_MIN_CONTENT_IMPORTANCE = 0.005


class NodeStats(NamedTuple):
    """Style tree statistics for one node. The defaults describe a node that appears on no other page."""

    n_styles: int = 1
    mean_chars: float | None = None
    presentation: float = 1.0
    content: float = 1.0


def compute_branch_importances(
    page: Page, node_stats: Sequence[NodeStats]
) -> list[float]:
    """Compute each node's composite importance from its own text and its children, weighted by size.

    The more layout styles a node has, the more weight its presentation entropy gets relative to its content.
    """
    sizes = [node.n_chars for node in page.nodes]
    weighted_sums = [size * stats.content for size, stats in zip(sizes, node_stats)]
    importances = [0.0] * len(sizes)
    for node_id, node in reversed(list(enumerate(page.nodes))):
        if weighted_sums[node_id] > 0:
            content_weight = ATTENUATION ** node_stats[node_id].n_styles
            importances[node_id] = (
                content_weight * weighted_sums[node_id] / sizes[node_id]
                + (1 - content_weight) * node_stats[node_id].presentation
            )
        if node_id and node.prior > NAMED_ASIDE:
            sizes[node.parent] += sizes[node_id]
            weighted_sums[node.parent] += sizes[node_id] * importances[node_id]
    return importances


def _cumulative_priors(page: Page, override_ids: set[int]) -> list[float]:
    """Multiply the priors along the path to each node. Nodes in ``override_ids`` count as at least ``DOUBTFUL``."""
    path_priors = [1.0]
    for node_id, node in enumerate(page.nodes[1:], 1):
        path_priors.append(
            path_priors[node.parent]
            * (max(node.prior, DOUBTFUL) if node_id in override_ids else node.prior)
        )
    return path_priors


def _find_title_block(page: Page, node_stats: Sequence[NodeStats]) -> int | None:
    """Find the most likely title block, scored by heading level, variation across pages and page title match."""
    path_priors = _cumulative_priors(page, set())
    level_counts = Counter(page.headings.values())

    def score_heading(block_id: int) -> float:
        (node_id, text), level = page.blocks[block_id], page.headings[block_id]
        node = page.nodes[node_id]
        level_weight = _HEADING_LEVEL_WEIGHTS.get(level, 0) / (
            level_counts[level] if level > 1 else 1
        )
        similarity = (
            1 + DECLARED_WEIGHT * len(text) / len(page.title)
            if text in page.title
            else 1
        )
        context_weight = TITLE_WEIGHT if node.in_article else node.header_prior
        return (
            level_weight
            * similarity
            * context_weight
            * path_priors[node_id]
            * max(node_stats[node_id].content, _MIN_CONTENT_IMPORTANCE)
        )

    best_block = max(page.headings, key=score_heading, default=None)
    return (
        best_block
        if best_block is not None and score_heading(best_block) >= _MIN_TITLE_SCORE
        else None
    )


def _find_core_container(
    page: Page, node_stats: Sequence[NodeStats], title_path: list[int]
) -> int | None:
    """Find the container with the most important prose. Size is the geometric mean of page size and host average."""
    nodes, scores = page.nodes, Counter()
    main_ids = [
        node_id
        for node_id, node in enumerate(nodes)
        if node.tag == "main" and node.prior
    ]
    path_priors = _cumulative_priors(
        page, {*title_path, *(page.lineage(main_ids[0]) if main_ids else ())}
    )
    title_container = next(
        (n for n in title_path if nodes[n].container == n and not nodes[n].is_header),
        None,
    )
    for node_id, (node, stats) in enumerate(zip(nodes, node_stats)):
        prose_chars = (
            max(node.n_chars - node.n_link_chars - node.n_heading_chars, 0)
            + node.n_chars / 20
        )
        if (
            node.n_chars
            and path_priors[node_id]
            and (path_priors[node_id] > NAMED_ASIDE or prose_chars >= MIN_STORY_CHARS)
        ):
            size = prose_chars * math.sqrt(
                (stats.mean_chars or node.n_chars) / node.n_chars
            )
            prior = path_priors[node_id] * (
                DECLARED_WEIGHT if node.in_article else 2 if node.in_main else 1
            )
            scores[node.container] += (
                size * max(stats.content, _MIN_CONTENT_IMPORTANCE) * prior
            )
    return max(
        sorted(scores),
        key=lambda n: scores[n] * (TITLE_WEIGHT if n == title_container else 1),
        default=None,
    )


def _find_article_extent(
    page: Page, core_id: int, title_block: int | None
) -> tuple[int, range]:
    """Return the article's root node and candidate block range, given its core container and title."""
    nodes = page.nodes
    core_path = page.lineage(core_id)
    article_id = next(
        (n for n in reversed(core_path) if nodes[n].tag == "article"), None
    )
    root_id = core_id if article_id is None else article_id
    section_ids = [
        n
        for n, node in enumerate(nodes)
        if n == root_id or (article_id is None and node.is_like(nodes[root_id]))
    ]
    root_blocks = page.blocks_within([root_id])
    if (title_block is not None and title_block in root_blocks) or (
        article_id is not None and root_blocks.start in page.headings
    ):
        return root_id, root_blocks
    if title_block is None or title_block >= root_blocks.stop:
        return (
            (nodes[root_id].parent, page.blocks_within(section_ids))
            if len(section_ids) > 1
            else (root_id, root_blocks)
        )
    title_path = set(page.lineage(page.blocks[title_block][0]))
    common_ancestor = next(n for n in core_path if n in title_path and n <= root_id)
    # Exclude content that follows the article in the page body, unless it is another section of the same kind.
    outer_id = core_path[core_path.index(common_ancestor) - 1]
    end_ids = (
        [root_id]
        if article_id is not None
        else [common_ancestor] if common_ancestor else [outer_id, *section_ids]
    )
    return common_ancestor, range(title_block, page.blocks_within(end_ids).stop)


def _find_article_start(
    page: Page, block_range: range, core_id: int, title_block: int | None
) -> int:
    """Find the first block of an untagged article: its title or core text, or else the first non-header block."""
    for block_id in block_range:
        node = page.nodes[page.blocks[block_id][0]]
        if block_id == title_block or (
            node.header_prior == 1
            and (title_block is None or node.container == core_id)
        ):
            return block_id
    return block_range.start


def extract_article_text(
    page: Page, node_stats: Sequence[NodeStats], min_importance: float
) -> str:
    """Return the article text, pruning subtrees whose importance relative to the core is below ``min_importance``."""
    nodes = page.nodes
    title_block = _find_title_block(page, node_stats)
    title_path = (
        [] if title_block is None else page.lineage(page.blocks[title_block][0])
    )
    core_id = _find_core_container(page, node_stats, title_path)
    if core_id is None:
        return ""
    root_id, block_range = _find_article_extent(page, core_id, title_block)
    title_block = (
        title_block if title_block is not None and title_block in block_range else None
    )
    importances = compute_branch_importances(page, node_stats)
    link_densities = page.link_shares()
    protected_ids = {
        *page.lineage(core_id),
        *(() if title_block is None else title_path),
    }
    override_kinds = {
        nodes[node_id].kind
        for node_id in page.lineage(core_id)
        if nodes[node_id].classes
    }

    def should_keep(node_id: int) -> bool:
        node = nodes[node_id]
        prior = 1.0 if node.kind in override_kinds and node.prior else node.prior
        if (
            prior == 1
            and nodes[node.parent].tag not in CONTAINER_TAGS
            and node.parent not in protected_ids
        ):
            return True
        if prior == 1 and (
            node.in_article or (root_id and node.tag not in CONTAINER_TAGS)
        ):
            prior = DECLARED_WEIGHT
        else:
            prior *= 1 - link_densities[node_id]
        return (
            prior
            * min(
                (
                    importances[node_id] / importances[core_id]
                    if importances[core_id]
                    else 1
                ),
                1,
            )
            >= min_importance
        )

    keep_mask = [False] * len(nodes)
    for node_id in range(root_id, len(nodes)):
        keep_mask[node_id] = node_id == root_id or (
            keep_mask[nodes[node_id].parent]
            and (node_id in protected_ids or should_keep(node_id))
        )
    start_block = (
        block_range.start
        if nodes[root_id].in_article
        else _find_article_start(page, block_range, core_id, title_block)
    )
    return " ".join(
        text
        for node_id, text in page.blocks[start_block : block_range.stop]
        if keep_mask[node_id]
    )
