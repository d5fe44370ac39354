"""Parse a batch of pages into flat node arrays. Nodes are block elements containing text and the runs between them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.pages.markup import parse_markup
from tallyhouse.llm.pages.roles import BOILERPLATE, get_role_mask
from tallyhouse.llm.support.arrays import lengths_to_offsets

# In labelled pages, marks an element's contents as main text ("yes" or "no"). Descendants inherit or override it.
LABEL_ATTRIBUTE = "data-main-text"

# HTML tag categories and parsing rules.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_SKIPPED_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script style svg template title video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Nodes(NamedTuple):
    """Columnar node data in document order, so the subtree of node i is the index range `[i, end[i])`.

    Only leaves have `text`. A page's root is its own `parent`; nodes with the same `shape` share a tag and class.
    """

    text: list[str]
    parent: np.ndarray
    end: np.ndarray
    roles: np.ndarray
    shape: np.ndarray
    link_chars: np.ndarray
    furniture_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray
    labelled_main: np.ndarray

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1]).astype(np.int64)


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse one or more pages. Any text is accepted, and unclosed elements are closed as they would be in a browser."""
    nodes, shape_ids = [], {}
    for html in pages:
        builder = _TreeBuilder(nodes, shape_ids)
        parse_markup(html, builder)
        builder.finish()
    numeric_columns = (
        np.array([getattr(node, name) for node in nodes], np.int64)
        for name in Nodes._fields[1:]
    )
    return Nodes([node.text for node in nodes], *numeric_columns)


class _Node:
    __slots__ = Nodes._fields

    def __init__(self, parent: int, end: int, roles: int = 0, shape: int = 0) -> None:
        self.text = ""
        self.parent = parent
        self.end = end
        self.roles = roles
        self.shape = shape
        self.link_chars = self.furniture_chars = self.tags = self.controls = (
            self.labelled_main
        ) = 0


class _OpenElement(NamedTuple):
    """An open element, its nearest block node (itself or an ancestor), and the flags that its text inherits."""

    tag: str
    block: int
    block_tag: str
    unread: bool = False
    in_link: bool = False
    in_furniture: bool = False
    labelled_main: bool = False


class _TreeBuilder:
    def __init__(self, nodes: list[_Node], shape_ids: dict[tuple, int]) -> None:
        self._nodes, self._shapes = nodes, shape_ids
        self._open = [_OpenElement("", len(nodes), "")]
        self._depths = defaultdict(list)
        self._run: list[tuple[str, _OpenElement]] = []
        self._after_line_break = False
        nodes.append(_Node(len(nodes), 0))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            while self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self._open[-1].block_tag)
        elif tag == "a" or tag == self._open[-1].tag and tag in ("p", "li"):
            self.end(tag)
        parent = self._open[-1]
        if not parent.unread:
            self._nodes[parent.block].tags += 1
            self._nodes[parent.block].controls += tag in _FORM_CONTROL_TAGS
            if tag == "hr" or tag == "br" and self._after_line_break:
                self._end_run()
            elif tag == "br":
                self.text(" ")
                self._after_line_break = True
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._enter(tag, attributes, parent))

    def end(self, tag: str) -> None:
        if not self._depths[tag]:
            if tag == "p":
                self._end_run()
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS or self._open[depth].block == self._open[-1].block:
            self._leave(depth)

    def text(self, data: str) -> None:
        is_blank = data.isspace()
        if not self._open[-1].unread and (self._run or not is_blank):
            self._run.append((data, self._open[-1]))
            self._after_line_break &= is_blank

    def finish(self) -> None:
        self._leave(1)
        self._end_run()
        self._nodes[self._open[0].block].end = len(self._nodes)

    def _enter(
        self, tag: str, attributes: dict[str, str], parent: _OpenElement
    ) -> _OpenElement:
        is_skipped = parent.unread or tag in _SKIPPED_TAGS
        labelled_main = parent.labelled_main
        names = ""
        if attributes:
            is_skipped = (
                is_skipped
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
            labelled_main = (
                attributes[LABEL_ATTRIBUTE] == "yes"
                if LABEL_ATTRIBUTE in attributes
                else labelled_main
            )
            names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        roles = get_role_mask(tag, names)
        if is_skipped or tag not in _BLOCK_TAGS:
            in_link = parent.in_link or "href" in attributes
            in_boilerplate = parent.in_furniture or roles & BOILERPLATE > 0
            return _OpenElement(
                tag,
                parent.block,
                parent.block_tag,
                is_skipped,
                in_link,
                in_boilerplate,
                labelled_main,
            )
        self._end_run()
        shape = self._shapes.setdefault(
            (tag, *attributes.get("class", "").split()[:1]), len(self._shapes) + 1
        )
        self._nodes.append(_Node(parent.block, 0, roles, shape))
        return _OpenElement(
            tag, len(self._nodes) - 1, tag, False, parent.in_link, False, labelled_main
        )

    def _leave(self, depth: int) -> None:
        while len(self._open) > depth:
            element, parent = self._open[-1], self._open[-2]
            if element.block != parent.block:
                self._end_run(ends_block=True)
                node = self._nodes[element.block]
                node.end = len(self._nodes)
                if node is self._nodes[-1] and not node.text:
                    self._nodes[parent.block].controls += self._nodes.pop().controls
            self._depths[self._open.pop().tag].pop()

    def _end_run(self, ends_block: bool = False) -> None:
        """Flush the buffered text run to a leaf node. A block with no other content becomes the leaf itself."""
        run, self._run = self._run, []
        text = " ".join("".join(data for data, _ in run).split()) if run else ""
        if not text:
            return
        block = self._open[-1].block
        if not ends_block or block < len(self._nodes) - 1:
            self._nodes.append(_Node(block, len(self._nodes) + 1))
        leaf = self._nodes[-1]
        leaf.text = text
        for data, element in run:
            leaf.link_chars += element.in_link and len(data.strip())
            leaf.furniture_chars += element.in_furniture and len(data.strip())
            leaf.labelled_main |= element.labelled_main and not data.isspace()
