"""Language-independent features for every node in a batch of pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.pages.dom import Nodes
from tallyhouse.llm.pages.roles import BOILERPLATE, HEADER, HEADING, ROLES, bits
from tallyhouse.llm.support.arrays import (
    dense_ranks,
    offsets_to_parent_indices,
    reduce_lists,
)

Features = Iterator[tuple[str, np.ndarray]]


def compute_node_features(nodes: Nodes) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    stats = _PageStats(nodes)
    groups = stats.density(), stats.attributes(), stats.position(), stats.siblings()
    return np.array([values for group in groups for _, values in group], np.float32).T


class _PageStats:
    """Aggregates shared across features, plus two reference nodes per page: its most likely headline and body."""

    def __init__(self, nodes: Nodes) -> None:
        self.nodes = nodes
        self.index = np.arange(len(nodes.text))
        self.offsets = np.append(
            np.flatnonzero(nodes.parent == self.index), len(self.index)
        )
        self.page = offsets_to_parent_indices(self.offsets)
        self.root = self.offsets[self.page]
        self.depth = nodes.path_sums(np.ones(len(self.index)))
        # Group siblings by tag and class.
        self.kinds, _ = dense_ranks(
            nodes.parent * (nodes.shape.max() + 1) + nodes.shape
        )

        self.own_chars = np.array([len(text) for text in nodes.text], np.int64)
        own_link_chars = np.minimum(nodes.link_chars, self.own_chars)
        self.chars, self.leaves = nodes.subtree_sums(
            self.own_chars
        ), nodes.subtree_sums(self.own_chars > 0)
        self.link_share = _safe_ratio(nodes.subtree_sums(own_link_chars), self.chars)
        self.page_share = _safe_ratio(self.chars, self.chars[self.root])
        sentences = nodes.subtree_sums(
            np.array([text.endswith((".", "!", "?", "。")) for text in nodes.text])
        )
        self.sentence_share = _safe_ratio(sentences, self.leaves)

        boilerplate_depth = nodes.path_sums(self.has(BOILERPLATE))
        in_content = self.under(bits("article_tag", "content"))
        headline_score = (
            3 * self.has(ROLES["h1"])
            + 1.5 * self.has(ROLES["h2"])
            + np.minimum(self.chars, 40) / 20
        )
        headline_score += (
            in_content
            - 4 * boilerplate_depth
            - 2 * self.link_share
            - 2 * (self.under(HEADER) & ~in_content)
        )
        headline = self.best(np.where(self.has(HEADING), headline_score, -np.inf))
        self.has_headline = self.has(HEADING)[headline]

        # A wrapper around the headline can have any name, such as "has-sidebar", without being boilerplate.
        is_wrapper = self.holds(headline) & (
            self.has(ROLES["h1"])[headline] | (self.page_share > 0.7)
        )
        self.in_furniture = (
            nodes.path_sums(
                self.has(BOILERPLATE) & ~is_wrapper & (self.page_share < 0.95)
            )
            > 0
        )
        self.own_prose = np.where(self.in_furniture, 0, self.own_chars - own_link_chars)
        self.prose = nodes.subtree_sums(self.own_prose)
        self.child_prose = np.bincount(nodes.parent, self.own_prose, len(self.index))
        self.body = self.best(self.child_prose)
        self.headline = np.where(self.has_headline, headline, self.body)

    def has(self, role_mask: int) -> np.ndarray:
        return self.nodes.roles & role_mask != 0

    def under(self, role_mask: int) -> np.ndarray:
        return self.nodes.path_sums(self.has(role_mask)) > 0

    def holds(self, ref_node: np.ndarray) -> np.ndarray:
        return (self.index <= ref_node) & (ref_node < self.nodes.end)

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page, taking the first on ties."""
        is_best = scores == reduce_lists(scores, self.offsets, np.maximum)[self.page]
        return reduce_lists(
            np.where(is_best, self.index, len(self.index)), self.offsets, np.minimum
        )[self.page]

    def density(self) -> Features:
        nodes, parent = self.nodes, self.nodes.parent
        prose_share = _safe_ratio(self.prose, self.prose[self.root])
        subtree_features = {
            "chars": self.chars,
            "leaves": self.leaves,
            "link_share": self.link_share,
            "prose_share": prose_share,
            "chars_per_leaf": _safe_ratio(self.chars, self.leaves),
            "controls": nodes.subtree_sums(nodes.controls),
            "copyright_signs": nodes.subtree_sums(
                np.array([text.startswith("©") for text in nodes.text])
            ),
        }
        for name, values in subtree_features.items():
            yield name, values
            yield f"parent_{name}", values[parent]
        yield "page_share", self.page_share
        yield "chars_per_tag", self.chars / (nodes.subtree_sums(nodes.tags) + 1)
        yield "sentence_share", self.sentence_share
        yield "child_prose_share", _safe_ratio(self.child_prose, self.prose[self.root])

    def attributes(self) -> Features:
        nodes = self.nodes
        for name, role in ROLES.items():
            yield name, self.has(role)
        articles = nodes.subtree_sums(self.has(ROLES["article_tag"]))
        yield "in_furniture", self.in_furniture
        yield "inline_furniture", _safe_ratio(
            nodes.subtree_sums(nodes.furniture_chars), self.chars
        )
        yield "prose_density", _safe_ratio(self.prose, self.chars)
        yield "under_furniture", self.under(BOILERPLATE)
        yield "under_header", self.under(HEADER)
        yield "under_content", self.under(ROLES["content"])
        yield "under_article", self.under(ROLES["article_tag"])
        yield "outside_articles", (articles[self.root] > 0) & (
            articles == 0
        ) & ~self.under(ROLES["article_tag"])

    def position(self) -> Features:
        nodes = self.nodes
        prose_before = np.cumsum(self.own_prose) - self.own_prose
        yield "depth", self.depth
        yield "prose_before", _safe_ratio(
            prose_before - prose_before[self.root], self.prose[self.root]
        )
        yield "has_headline", self.has_headline
        yield "headline_is_h1", self.has(ROLES["h1"])[self.headline]
        # Position relative to the innermost article or content element containing both the headline and the body.
        for name in ("article_tag", "content"):
            is_container = (
                self.has(ROLES[name])
                & self.holds(self.headline)
                & self.holds(self.body)
            )
            yield f"levels_outside_{name}", nodes.subtree_sums(is_container)[
                self.root
            ] - nodes.path_sums(is_container)
            yield f"levels_inside_{name}", nodes.path_sums(is_container)
        for name, ref_node in (("headline", self.headline), ("body", self.body)):
            has_ref = self.holds(ref_node)
            common_ancestor_depth = nodes.path_sums(has_ref)
            yield f"levels_up_to_{name}", self.depth - common_ancestor_depth
            yield f"levels_down_to_{name}", self.depth[ref_node] - common_ancestor_depth
            yield f"side_of_{name}", np.sign(self.index - ref_node)
            # The outermost element that contains this node but not the reference node.
            branch = np.where(
                has_ref,
                self.index,
                nodes.path_sums(self.index * (has_ref[nodes.parent] & ~has_ref)),
            )
            yield f"{name}_branch_links", self.link_share[branch]
            yield f"{name}_branch_prose", _safe_ratio(
                self.prose, self.prose[self.root]
            )[branch]
            yield f"{name}_branch_distance", prose_before[branch] - prose_before[
                ref_node
            ] - self.prose[ref_node]
            # A split article continues in a sibling with the same tag and class that contains mostly paragraphs.
            yield f"{name}_branch_is_twin", (
                np.bincount(self.kinds, has_ref)[self.kinds[branch]] > 0
            ) & ~has_ref
            yield f"{name}_branch_paragraphs", (
                _safe_ratio(self.child_prose, self.chars) * self.sentence_share
            )[branch]

    def siblings(self) -> Features:
        nodes = self.nodes
        group_ids = self.kinds
        num_nodes = len(self.index)
        sibling_counts = np.bincount(
            nodes.parent[self.index != self.root], minlength=num_nodes
        )[nodes.parent]
        group_sizes = np.bincount(group_ids)[group_ids]
        has_next = nodes.end < nodes.end[nodes.parent]
        following = np.where(has_next, nodes.end, -1)
        preceding = np.full(num_nodes, -1)
        preceding[following[has_next]] = self.index[has_next]
        # Comments and teasers look like repeated records: siblings with the same tag and class, each with a few fields.
        is_record = (
            (group_sizes > 1)
            & (self.leaves > 1)
            & ~self.has(ROLES["table"] | ROLES["list"])
        )
        structure_ids, _ = dense_ranks(
            group_ids * (self.leaves.max() + 1) + self.leaves
        )
        is_record &= (np.bincount(structure_ids)[structure_ids] > 1) & ~self.holds(
            self.headline
        )
        yield "siblings", sibling_counts
        yield "siblings_alike", group_sizes
        yield "share_alike", _safe_ratio(group_sizes, sibling_counts)
        yield "prose_of_alike", _safe_ratio(
            np.bincount(group_ids, self.prose)[group_ids], self.prose[self.root]
        )
        yield "is_text_run", nodes.shape == 0
        yield "in_record", nodes.path_sums(is_record)
        yield "record_share", _safe_ratio(
            nodes.subtree_sums(self.own_chars * (nodes.path_sums(is_record) > 0)),
            self.chars,
        )
        for name, sibling in (("preceding", preceding), ("following", following)):
            yield f"{name}_chars", np.where(sibling >= 0, self.chars[sibling], -1)
            yield f"{name}_links", np.where(sibling >= 0, self.link_share[sibling], -1)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
