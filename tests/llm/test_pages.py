"""Tests for HTML parsing, boosted trees, hierarchical decoding and main-text extraction on unseen pages.

All pages, including their adverts and reader comments, are synthetic test data.
"""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.pages.boosting import fit_trees
from tallyhouse.llm.pages.dom import LABEL_ATTRIBUTE, parse_pages
from tallyhouse.llm.pages.extraction import (
    decode,
    extract_main_text,
    join_page_texts,
    train_extractor,
)
from tallyhouse.llm.pages.features import compute_node_features
from tallyhouse.llm.pages.layouts import (
    generate_synthetic_page,
    generate_synthetic_pages,
)
from tallyhouse.llm.queries import main_texts, read_table
from tests.compare import rows
from tests.llm.corpus import prose

FIRST, SECOND, THIRD, *CHATTER = (prose(seed, 30) for seed in range(8))
ARTICLE_HTML = f"<h1>The bridge opens again</h1><p>{FIRST}<p>{SECOND}<h2>What comes next</h2><p>{THIRD}<p>The end."
ARTICLE_TEXT = "\n\n".join(
    ["The bridge opens again", FIRST, SECOND, "What comes next", THIRD, "The end."]
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>Sport</a><li><a href=/b>Weather</a></ul>"
)
COMMENTS_HTML = "".join(
    f"<div><div>reader{n}</div><p>{text}</p></div>" for n, text in enumerate(CHATTER)
)
SITE_LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside>{CHATTER[0]}</aside></article><section id=comments><h2>Replies</h2>{COMMENTS_HTML}</section></main>
        <form><p>Join our letter today.</p><input></form><footer>&copy; Daily. {CHATTER[1]}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id=cookieNotice>We use cookies, as everybody does.</div>
        <div class=top-menu>{NAV_LINKS_HTML}</div><div class=post-body>{ARTICLE_HTML}<div class=sponsored>Buy a boat now.</div></div>
        <div class=comment-list>{COMMENTS_HTML}</div><div class=sidebar><h3>About</h3><p>{CHATTER[2]}</div></div>""",
    "anonymous": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>5 replies</h3>{COMMENTS_HTML}</div></div>
        <div>&copy; Daily <a href=/t>Terms</a></div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Daily, all rights kept</table>",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def extract_texts(model, pages):
    nodes = parse_pages(pages)
    return join_page_texts(
        nodes, decode(nodes.parent, model.log_odds(compute_node_features(nodes)))
    ).to_pylist()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp &#x1F600;&eacute; <p>d", ["a bc & 😀é", "d"]),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        ("<p><b>a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><P>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button><select><option>e</select>",
            ["b"],
        ),
        ("<b><p>a</b>b</p></div></body>c", ["ab", "c"]),
        ("<p title='a>b'>&#" + "9" * 5_000 + ";&#0000000000065;", ["\ufffdA"]),
    ],
    ids=[
        "references",
        "runs",
        "breaks",
        "unread",
        "hidden",
        "misnested",
        "long numbers",
    ],
)
def test_parsed_text_blocks_match_browser_rendering(markup, blocks):
    assert list(filter(None, parse_pages([markup]).text)) == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["x", " ", "<", "&", "<!--", "<![", "<a href=x>", "<p hidden>"]
            )
            | st.from_regex("</?(p|li|td|tr|h1|a|b|div|br|svg)>", fullmatch=True)
        ).map("".join),
        min_size=1,
    )
)
def test_malformed_html_yields_valid_tree_and_batch_independent_features(pages):
    nodes = parse_pages(pages)
    node_ids = np.arange(len(nodes.text))
    assert (
        (nodes.parent <= node_ids)
        & (node_ids < nodes.end)
        & (nodes.end <= nodes.end[nodes.parent])
    ).all()
    assert np.array_equal(
        compute_node_features(nodes),
        np.concatenate([compute_node_features(parse_pages([page])) for page in pages]),
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<a b='", "<![", "</", "<script>", "<b>", "&"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert "first" in parse_pages(["<p>first</p>" + opening * 100_000]).text


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6_000, 5)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 2] + features[:, 4] > 0)
    trees = fit_trees(features[:5_000], labels[:5_000])
    assert np.mean((trees.log_odds(features[5_000:]) > 0) == labels[5_000:]) > 0.93


@pytest.mark.parametrize("seed", range(20))
def test_hierarchical_decoding_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    parents = np.array([rng.integers(max(node, 1)) for node in range(9)])
    log_odds = rng.normal(size=9)
    masks = np.array(list(product([False, True], repeat=9)))
    valid_masks = masks[(masks <= masks[:, parents]).all(axis=1)]
    assert (
        decode(parents, log_odds).tolist()
        == valid_masks[(valid_masks @ log_odds).argmax()].tolist()
    )


@pytest.mark.parametrize("site", SITE_LAYOUTS)
def test_extracts_article_from_each_site_layout(model, site):
    assert extract_texts(model, [SITE_LAYOUTS[site]]) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    ("middle", "blocks"),
    [
        ("<article><h1>Brief</h1><p>Very brief.</article>", ["Brief", "Very brief."]),
        (
            f"<main><header><h1>Up</h1></header><div><p>{FIRST}</div><div><p>{THIRD}</div></main>",
            ["Up", FIRST, THIRD],
        ),
        (
            f"<article><p>{FIRST}<p><a href=x>Source.</a><p>{SECOND}</article>",
            [FIRST, "Source.", SECOND],
        ),
        (f"<div id=comments>{COMMENTS_HTML}</div>", []),
    ],
    ids=["short", "sections", "cited link", "no article"],
)
def test_extracts_atypical_articles_in_full(model, middle, blocks):
    page = f"<header>Daily <nav>{NAV_LINKS_HTML}</nav></header>{middle}<footer>&copy; Daily. {CHATTER[0]}</footer>"
    assert extract_texts(model, [page]) == ["\n\n".join(blocks)]


@pytest.mark.parametrize("container", ["div", "div class=c7", "div class=story"])
def test_extraction_continues_after_inline_advert(model, container):
    advert = "<div><a href=/b>Buy a boat now and pay for it next year</a></div>"
    article = (
        f"<{container}>{ARTICLE_HTML}</div>{advert}<{container}><p>{CHATTER[0]}</div>"
    )
    page = f"<div>{NAV_LINKS_HTML}</div>{article}<div>&copy; Daily <a href=/t>Terms</a></div>"
    assert extract_texts(model, [page]) == [f"{ARTICLE_TEXT}\n\n{CHATTER[0]}"]


def test_exact_match_rate_on_held_out_layouts(model):
    labelled_pages = [generate_synthetic_page(seed) for seed in range(50_000, 50_300)]
    nodes = parse_pages(labelled_pages)
    expected = join_page_texts(nodes, nodes.labelled_main > 0).to_pylist()
    actual = extract_texts(
        model,
        [re.sub(f'{LABEL_ATTRIBUTE}="\\w+"', "", page) for page in labelled_pages],
    )
    assert np.mean([a == b for a, b in zip(actual, expected)]) > 0.9


def test_extraction_handles_edge_case_pages(spark, model):
    long_page = f"<article><h1>Long</h1>{f'<p>{FIRST}' * 12_000}"
    deeply_nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        deeply_nested_page,
        SITE_LAYOUTS["table"],
        SITE_LAYOUTS["table"],
    ]
    pages_df = spark.createDataFrame(enumerate(pages), "n int, html string").selectExpr(
        "*", "'own' AS text"
    )
    texts = [text for _, text in rows(extract_main_text(pages_df, model), "n", "text")]
    assert texts == [
        "",
        "",
        "",
        "",
        "\n\n".join(["Long", *[FIRST] * 12_000]),
        *[ARTICLE_TEXT] * 3,
    ]
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_reference_text(page):
        blocks = page.partition("<article>")[2].partition("</article>")[0].split("<p>")
        return "\n\n".join(
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )

    pages = rows(read_table(spark, sample_dir, "pages"))
    assert rows(main_texts(spark, sample_dir)) == [
        (*row[:2], extract_reference_text(row[2]), len(extract_reference_text(row[2])))
        for row in pages
    ]
