"""Parse a web page into a tree of layout nodes and a list of text blocks, handling malformed HTML much as browsers do."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    |[!?][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HREF_ONLY_PATTERN = re.compile(r"""\s*href="[^"]*"\s*""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote caption figcaption summary tr thead tbody".split()
)
_LAYOUT_TAGS = frozenset(
    """div section article main header footer nav aside form menu dialog ul ol dl table td th figure fieldset details
    address center hgroup""".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
CONTAINER_TAGS = frozenset(
    "body div section article main header footer nav aside form center td".split()
)

# Prior likelihood that an element is article content, based on its markup alone. A plain element has a prior of 1.
DOUBTFUL = 0.3
NAMED_ASIDE = 0.03
TAGGED_ASIDE = 0.01

# Tags, roles and class or ID keywords that mark an element as non-text or boilerplate.
_CONTROL_TAGS = frozenset(
    "template select button svg object canvas video audio".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert alertdialog menu".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement sponsored promo nav navbar breadcrumb breadcrumbs pagination masthead footer
    sidebar comment comments cookie consent popup modal newsletter subscribe signup login""".split()
)
# Keywords that indicate boilerplate only when alone or with filler words: "related-posts", but not "related-work".
_AMBIGUOUS_NAMES = frozenset(
    """sponsor banner navigation menu widget related recommended share sharing social reply replies cookies notice
    copyright""".split()
)
_FILLER_NAMES = frozenset(
    """area articles bar block bottom box button buttons container content icons item links list main media page panel
    post posts section site slot stories this tools top wrap wrapper""".split()
)
# A class or ID with one of these prefixes describes a state or a topic, as in "has-comments".
_STATE_PREFIXES = frozenset("has with without no is tag category".split())
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments|responses|replies)\W*\d*\W*|leave a (comment|reply)"
)


@dataclass(slots=True)
class Node:
    """A layout element. ``label`` is unique among its siblings, and ``style`` lists the kinds of its children.

    ``container`` is the nearest ancestor-or-self whose tag is in ``CONTAINER_TAGS``, which excludes paragraphs, lists
    and tables. ``header_prior`` is below 1 inside a possible site header. The character counts cover only the node's
    own text, excluding its children.
    """

    parent: int
    tag: str
    kind: str = ""
    label: str = ""
    classes: str = ""
    prior: float = 1.0
    container: int = 0
    in_article: bool = False
    in_main: bool = False
    is_header: bool = False
    header_prior: float = 1.0
    n_chars: int = 0
    n_link_chars: int = 0
    n_heading_chars: int = 0
    style: list[str] = field(default_factory=list)

    def is_like(self, other: Node) -> bool:
        """Return whether both nodes are siblings with the same tag and classes. Only sections match without a class."""
        is_comparable = bool(self.classes) or self.tag == "section"
        return is_comparable and (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )


def _name_prior(name: str, may_be_topic: bool) -> float:
    """Return the content prior for one class or ID. ``may_be_topic`` marks an ID that may just repeat a heading."""
    words = [part.lower() for part in _NAME_PART.findall(name)]
    other_words = set(words) - _BOILERPLATE_NAMES - _AMBIGUOUS_NAMES
    if other_words == set(words) or words[0] in _STATE_PREFIXES:
        return 1.0
    is_boilerplate = other_words <= _FILLER_NAMES or not (
        may_be_topic or _BOILERPLATE_NAMES.isdisjoint(words)
    )
    return NAMED_ASIDE if is_boilerplate else DOUBTFUL


def _element_prior(tag: str, attrs: dict[str, str]) -> float:
    if (
        tag in _CONTROL_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return 0.0
    if tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES:
        return TAGGED_ASIDE
    priors = [_name_prior(name, False) for name in attrs.get("class", "").split()]
    if "id" in attrs and tag not in _HEADING_LEVELS:
        priors.append(_name_prior(attrs["id"], tag == "section"))
    return min(priors + [NAMED_ASIDE if tag == "form" else 1.0])


class Page:
    """A parsed page: ``nodes`` lists parents before children, and ``blocks`` has ``(node_id, text)`` in document order.

    Headings, plain paragraphs and list items are not nodes: their text belongs to the enclosing layout element.
    ``headings`` maps the index of each heading block to its level, and ``title`` is the text of the ``<title>`` tag.
    """

    def __init__(self, html: str | None) -> None:
        self.nodes = [Node(-1, "body")]
        self.blocks = []
        self.headings = {}
        self.title = ""
        self._open = [("", 0)]
        self._n_open = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._held = []
        self._in_link = False
        self._level = 0
        html, offset = html or "", 0
        for token in _TOKEN.finditer(html):
            if token.start() > offset:
                self._add_text(html[offset : token.start()])
            offset = token.end()
            raw_tag, closing, tag, attributes = token.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(
                    unescape(token[0].partition(">")[2].rpartition("</")[0]).split()
                )
        self._add_text(html[offset:])
        self._end_block()

    def lineage(self, node_id: int) -> list[int]:
        """Return the IDs of a node and its ancestors, innermost first."""
        path = [node_id]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def blocks_within(self, node_ids: list[int]) -> range:
        """Return the index range from the first to the last block in the given nodes or their descendants."""
        subtree_ids = set(node_ids)
        for node_id in range(min(node_ids) + 1, len(self.nodes)):
            if self.nodes[node_id].parent in subtree_ids:
                subtree_ids.add(node_id)
        block_indices = [
            index
            for index, (node_id, _) in enumerate(self.blocks)
            if node_id in subtree_ids
        ]
        return (
            range(block_indices[0], block_indices[-1] + 1)
            if block_indices
            else range(0)
        )

    def link_shares(self) -> list[float]:
        """Return each node's link density: the fraction of its subtree's text that is link text."""
        totals = [[node.n_link_chars, node.n_chars] for node in self.nodes]
        for node, (n_link_chars, n_chars) in zip(self.nodes[:0:-1], totals[:0:-1]):
            totals[node.parent][0] += n_link_chars
            totals[node.parent][1] += n_chars
        return [n_link_chars / max(n_chars, 1) for n_link_chars, n_chars in totals]

    def _add_text(self, text: str) -> None:
        text = unescape(text)
        self._pieces.append(text)
        node = self.nodes[self._open[-1][1]]
        n_chars = len(text.strip())
        node.n_chars += n_chars
        node.n_link_chars += n_chars * self._in_link
        node.n_heading_chars += n_chars * (self._level > 0)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node = self.nodes[node_id := self._open[-1][1]]
                if self._level:
                    self.headings[len(self.blocks)] = self._level
                    if (
                        node_id
                        and node.n_chars == node.n_heading_chars
                        and _COMMENTS_HEADING.fullmatch(text)
                    ):
                        node.prior = min(node.prior, NAMED_ASIDE)
                self.blocks.append((node_id, text))
            self._pieces = []

    def _end(self, tag: str) -> None:
        if tag in _TEXT_TAGS or tag in _LAYOUT_TAGS or tag == "br":
            self._end_block()
        while self._n_open[tag]:
            closed_tag, node_id = self._open[-1]
            if node_id != self._open[-2][1]:
                self._end_inner(closed_tag)
            self._open.pop()
            self._n_open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            self._level *= closed_tag not in _HEADING_LEVELS
            if closed_tag == tag:
                break

    def _end_inner(self, tag: str) -> None:
        """Close a node. For an inline node, discard its text and resume the enclosing block."""
        if tag in _TEXT_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
        else:
            self._pieces = self._held.pop()

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        is_block = tag in _TEXT_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end("p")
            if self._open[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        elif tag == "a":
            self._end("a")
            self._in_link = "href" in attributes.lower()
        node_id = self._open[-1][1]
        if (
            tag in _LAYOUT_TAGS
            or tag in _CONTROL_TAGS
            or (attributes and not _HREF_ONLY_PATTERN.fullmatch(attributes))
        ):
            node_id = self._add_node(node_id, tag, attributes, is_block)
        elif is_block:
            self._add_style(node_id, tag)
        self._level = _HEADING_LEVELS.get(tag, 0 if is_block else self._level)
        self._open.append((tag, node_id))
        self._n_open[tag] += 1

    def _add_style(self, node_id: int, kind: str) -> None:
        style = self.nodes[node_id].style
        if style[-1:] != [kind]:
            style.append(kind)

    def _add_node(
        self, parent_id: int, tag: str, attributes: str, is_block: bool
    ) -> int:
        """Open a node and return its ID, or return ``parent_id`` if the element is just part of the parent's text."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        name_tokens = {
            part.lower()
            for part in _NAME_PART.findall(
                f"{attrs.get('class', '')} {attrs.get('id', '')}"
            )
        }
        prior = _element_prior(tag, attrs)
        parent = self.nodes[parent_id]
        node_id = len(self.nodes)
        if not (
            prior < DOUBTFUL
            or tag in _LAYOUT_TAGS
            or (is_block and name_tokens and tag not in _HEADING_LEVELS)
        ):
            return parent_id
        kind = " ".join([tag, *sorted(name_tokens)])
        self._siblings[parent_id, kind] += 1
        self._add_style(parent_id, kind)
        tag = "main" if attrs.get("role") == "main" else tag
        is_header = tag in ("header", "hgroup") or "header" in name_tokens
        node = Node(
            parent_id,
            tag,
            kind,
            f"{kind} {self._siblings[parent_id, kind]}",
            attrs.get("class", ""),
            prior,
        )
        node.container = node_id if tag in CONTAINER_TAGS else parent.container
        node.in_article, node.in_main = (
            parent.in_article or tag == "article",
            parent.in_main or tag == "main",
        )
        node.is_header = is_header
        node.header_prior = min(
            parent.header_prior,
            (0.1 if parent_id else TAGGED_ASIDE) if is_header else 1,
        )
        self.nodes.append(node)
        if not is_block:
            self._held.append(self._pieces)
            self._pieces = []
        return node_id
