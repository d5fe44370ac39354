"""Synthetic labelled pages for users without training data: filler text in common site layouts.

Each page uses one of three markup styles: semantic tags, descriptive class names, or neither. Some are deliberately
misleading, with short articles, long comments, adverts inside the article and wrappers named after a sidebar.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.pages.dom import LABEL_ATTRIBUTE
from tallyhouse.llm.pages.roles import TOKEN_ROLES

T = TypeVar("T")
Part = Callable[[], str]

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur elit sed do tempor ut labore et magna aliqua enim ad minim".split()
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comment": "section",
}
_WRAPPERS = "wrapper container page row layout inner content main has-sidebar with-nav content-sidebar-wrap".split()
_MAIN = f'{LABEL_ATTRIBUTE}="yes"'
_OTHER = f'{LABEL_ATTRIBUTE}="no"'


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 3_000, first_seed: int = 0
) -> DataFrame:
    """Deterministically generate `num_pages` labelled pages (page_id, html) for `train_extractor`."""

    def generate_batch(seeds: pa.Array) -> pa.Array:
        return pa.array([generate_synthetic_page(seed) for seed in seeds.to_pylist()])

    seeds_df = spark.range(first_seed, first_seed + num_pages)
    return seeds_df.select(
        col("id").alias("page_id"),
        arrow_udf(generate_batch, "string")("id").alias("html"),
    )


def generate_synthetic_page(seed: int) -> str:
    """Generate the labelled HTML page for `seed`."""
    return _SyntheticSite(seed).page()


def _render_element(tag: str, contents: str, *attributes: str) -> str:
    """Render an HTML element, or return `contents` unwrapped if `tag` is empty."""
    return f"<{' '.join([tag, *attributes])}>{contents}</{tag}>" if tag else contents


def _render_elements(tag: str, contents: Iterable[str]) -> str:
    return " ".join(_render_element(tag, content) for content in contents)


class _RandomContent(random.Random):
    def pick(self, *options: T) -> T:
        return self.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, probability: float, *parts: Part) -> str:
        """Render each part with the given probability, in random order."""
        return "".join(
            part()
            for part in self.sample(parts, len(parts))
            if self.chance(probability)
        )

    def words(self, median_words: int, spread: float = 0.4) -> str:
        return " ".join(
            self.choices(
                _FILLER_WORDS,
                k=max(round(median_words * self.lognormvariate(0, spread)), 1),
            )
        )

    def prose(self, median_words: int) -> str:
        return self.words(median_words, spread=0.9) + ("." if self.chance(0.85) else "")

    def link(self, median_words: int) -> str:
        return _render_element("a", self.words(median_words), 'href="/"')

    def subheading(self) -> str:
        return _render_element(self.pick("h2", "h3"), self.words(3))

    def links(self, median_words: int) -> str:
        links = [self.link(median_words) for _ in range(self.pick(2, 3, 4, 6))]
        return self.pick(
            _render_element("ul", _render_elements("li", links)),
            _render_elements(self.pick("div", "p"), links),
            " | ".join(links),
        )


class _SyntheticSite(_RandomContent):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.is_semantic, self.is_telling = self.pick(
            (True, True), (False, True), (False, False)
        )
        self.has_classes = self.chance(0.6)
        self.paragraph_tag = self.pick("p", "p", "p", "p", "div", "")
        self.paragraph_words = self.pick(3, 8, 20, 40, 40, 80)

    def page(self) -> str:
        if self.chance(0.08):
            return self.pick(self.article, self.paragraph, self.passage)()
        column = self.some(0.25, self.menu, self.advert) + self.some(
            0.93 if self.is_telling else 1, self.article
        )
        column += self.some(
            0.25, self.menu, self.advert, self.form, self.sidebar
        ) + self.some(0.4, self.comments)
        cells = self.sample([self.wrap(column), self.some(0.5, self.sidebar)], 2)
        middle = (
            _render_element(
                "table", _render_element("tr", _render_elements("td", cells))
            )
            if self.chance(0.1)
            else "".join(cells)
        )
        top = self.some(0.65, self.masthead, self.menu) + self.some(
            0.25, self.notice, self.advert
        )
        bottom = (
            self.some(0.15, self.form)
            + self.some(0.85, self.footer)
            + self.some(0.15, self.notice)
        )
        return _render_element(
            "form" if self.chance(0.03) else "body",
            self.wrap(top + self.wrap(middle) + bottom),
        )

    def article(self) -> str:
        header = self.some(0.9, self.headline) + self.some(0.15, self.byline)
        header = self.region("header", header, _MAIN) if self.chance(0.2) else header
        blocks = [
            self.paragraph(),
            *(self.block() for _ in range(int(self.lognormvariate(1.3, 1.1)))),
        ]
        body = self.sections(blocks) if self.chance(0.3) else "".join(blocks)
        body = self.region("content", body, _MAIN) if self.chance(0.3) else body
        if self.is_telling:
            body += self.some(0.1, self.footer, self.comments, self.form, self.notice)
        prefix, contents = (header, body) if self.chance(0.1) else ("", header + body)
        if self.is_semantic:
            return prefix + _render_element(
                self.pick("article", "article", "main"), contents, _MAIN
            )
        if self.chance(0.15):
            return prefix + self.interrupted(contents)
        return prefix + (
            _render_element("font", contents, _MAIN)
            if self.chance(0.08)
            else self.region("content", contents, _MAIN)
        )

    def interrupted(self, first_part: str) -> str:
        """Render an article split across containers with the same tag and class, separated by adverts."""
        class_attr = self.pick(
            "", 'class="part"', 'class="story"' if self.is_telling else ""
        )
        remaining_parts = (
            self.pick(self.paragraph, self.passage)() for _ in range(self.pick(1, 1, 2))
        )
        return self.advert().join(
            _render_element("div", part, class_attr, _MAIN)
            for part in (first_part, *remaining_parts)
        )

    def passage(self) -> str:
        return "".join(self.paragraph() for _ in range(self.pick(2, 3, 5)))

    def headline(self) -> str:
        return _render_element(
            "h1" if self.chance(0.8) else "h2",
            self.words(8) + self.pick("", "", "."),
            _MAIN,
        )

    def byline(self) -> str:
        return _render_element(
            self.pick("p", "div"), self.words(4), 'class="byline"', _MAIN
        )

    def sections(self, blocks: list[str]) -> str:
        size = self.pick(1, 1, 2, 3, 4)
        tag = self.pick("section", "div")
        heading_prob = self.pick(0, 0.5, 1)
        groups = (
            "".join(blocks[start : start + size])
            for start in range(0, len(blocks), size)
        )
        groups = (self.some(heading_prob, self.subheading) + group for group in groups)
        return "".join(
            _render_element(tag, group) if self.chance(0.85) else group
            for group in groups
        )

    def block(self) -> str:
        if self.chance(0.72):
            return self.paragraph()
        if self.chance(0.7):
            content_parts = (
                self.subheading,
                self.quotation,
                self.enumeration,
                self.table,
                self.figure,
                self.citation,
            )
            return self.choice(content_parts)()
        boilerplate_parts = (
            [self.advert, self.sidebar, self.notice] if self.is_telling else []
        )
        return self.pick(self.advert, self.menu, *boilerplate_parts)()

    def paragraph(self) -> str:
        text = self.prose(1 if self.chance(0.08) else self.paragraph_words)
        for _ in range(self.pick(0, 0, 0, 1, 1, 3)):
            text = " ".join(
                [
                    self.words(5),
                    self.pick(self.link(3), _render_element("b", self.words(2))),
                    text,
                ]
            )
        return _render_element(self.paragraph_tag or "span", text, _MAIN) + (
            "" if self.paragraph_tag else "<br><br>"
        )

    def quotation(self) -> str:
        return _render_element(
            self.pick("blockquote", "pre"), self.pick(self.prose(20), self.paragraph())
        )

    def citation(self) -> str:
        return _render_element("p", self.link(3) + self.pick("", "."))

    def enumeration(self) -> str:
        return _render_element(
            "ul",
            _render_elements(
                "li",
                (
                    self.pick(self.words(4), self.prose(12))
                    for _ in range(self.pick(2, 3, 5))
                ),
            ),
        )

    def table(self) -> str:
        rows = range(self.pick(1, 2, 3, 5))
        columns = range(self.pick(2, 3))
        return _render_element(
            "table",
            _render_elements(
                "tr",
                (
                    _render_elements("td", (self.words(2, spread=1) for _ in columns))
                    for _ in rows
                ),
            ),
        )

    def figure(self) -> str:
        return _render_element(
            "figure", "<img src=x>" + _render_element("figcaption", self.prose(8))
        )

    def menu(self) -> str:
        return self.region(self.pick("menu", "menu", "menu", "social"), self.links(1))

    def masthead(self) -> str:
        site_name = _render_element(
            self.pick("h1", "h2", "div", "div", "p"),
            self.pick(self.link(2), self.link(2), self.words(2)),
        )
        tagline = _render_element("p", self.prose(6)) if self.chance(0.4) else ""
        return self.region("header", site_name + tagline + self.some(0.5, self.menu))

    def footer(self) -> str:
        legal_text = self.pick("&copy; ", "&copy; ", "") + self.prose(8)
        extra_lines = self.sample(
            [self.links(2), self.prose(20)], self.pick(0, 0, 1, 2)
        )
        return self.region("footer", self.lines(legal_text, *extra_lines))

    def sidebar(self) -> str:
        widgets = (
            self.some(0.7, self.subheading) + self.widget()
            for _ in range(self.pick(1, 1, 2, 3))
        )
        return self.region("sidebar", _render_elements(self.pick("div", ""), widgets))

    def widget(self) -> str:
        teasers = _render_elements(
            "div",
            (
                _render_element("h4", self.link(6))
                + _render_element("p", self.prose(15))
                for _ in range(3)
            ),
        )
        return self.pick(
            self.links(5), self.links(2), teasers, _render_element("p", self.prose(30))
        )

    def notice(self) -> str:
        return self.region(
            "notice",
            self.lines(
                self.prose(18) + self.pick("", self.link(2), "<button>ok</button>")
            ),
        )

    def advert(self) -> str:
        if self.is_telling and self.chance(0.1):
            return _render_element(
                "div",
                _render_element(
                    self.pick("span", "ins"), self.prose(8), 'class="ad"', _OTHER
                ),
            )
        link_html = self.pick(self.link(8), f"{self.words(5)} {self.link(4)}")
        return self.region(
            "advert",
            self.lines(
                self.prose(10) if self.is_telling and self.chance(0.5) else link_html
            ),
        )

    def form(self) -> str:
        intro_text = self.prose(12) if self.chance(0.6) else ""
        fields = _render_element("label", self.words(2)) + "<input><button>go</button>"
        return self.region(
            "form", _render_element("form", self.lines(intro_text, fields))
        )

    def comments(self) -> str:
        tag = self.pick("div", "div", "li", "article")
        median_words = self.pick(10, 25, 60)
        render_author = self.pick(self.link, self.words)
        class_attr = (
            'class="comment"' if self.is_telling and self.chance(0.7) else 'class="c"'
        )
        author_tag = self.pick("div", "div", "b")
        has_reply_link = self.chance(0.4)
        has_author = not self.is_telling or self.chance(0.7)

        def render_comment() -> str:
            author = _render_element(author_tag, render_author(2)) if has_author else ""
            reply = self.link(1) if has_reply_link else ""
            return _render_element(
                tag,
                author + _render_element("p", self.prose(median_words)) + reply,
                class_attr,
            )

        thread = _render_element(
            "ol" if tag == "li" else "",
            "".join(render_comment() for _ in range(self.pick(1, 2, 3, 4, 6, 9))),
        )
        return self.region(
            "comment",
            self.some(0.6, self.subheading) + thread + self.some(0.3, self.form),
        )

    def region(self, role: str, contents: str, label: str = _OTHER) -> str:
        """Render a container for `role`, choosing its tag and class or id according to the site's markup style."""
        tag = (
            _SEMANTIC_TAGS.get(role, "div")
            if self.is_semantic and self.chance(0.85)
            else "div"
        )
        if self.is_telling and self.chance(0.96 if tag in ("div", "section") else 0.3):
            name = self.pick("", "", "site-", "post-", "main-") + self.choice(
                TOKEN_ROLES[role].split()
            )
        else:
            name = f"x{self.randrange(99)}" if self.has_classes else ""
        return _render_element(
            tag, contents, f'{self.pick("class", "class", "id")}="{name}"', label
        )

    def wrap(self, contents: str) -> str:
        for _ in range(self.pick(0, 0, 1, 1, 2)):
            tag = "main" if self.is_semantic and self.chance(0.2) else "div"
            contents = _render_element(
                tag,
                contents,
                f'class="{self.choice(_WRAPPERS)}"' if self.is_telling else "",
            )
        return contents

    def lines(self, *texts: str) -> str:
        return _render_elements(self.pick("p", "div", ""), texts)
