"""Tests for main text extraction on hand-written synthetic pages and held-out layouts."""

import itertools

import numpy as np
import pytest

from fundloom.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from fundloom.llm.dom import LABEL_ATTRIBUTE, DomForest
from fundloom.llm.main_text import (
    MainTextExtractor,
    decode,
    extract_main_text,
    fit_extractor,
)
from fundloom.llm.page_layouts import generate_labelled_page
from tests.llm.corpus import prose, records, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"

ONE, TWO, OTHER = (" ".join(prose(seed, 48).split()) for seed in range(3))
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
ARTICLE_HTML = f"<h1>Big news</h1><p>{ONE}<h2>More</h2><p>{TWO}</p>"
TEXT_WITH_INLINE_LINKS = " ".join(
    word if i % 4 else f"<a>{word}</a>" for i, word in enumerate(ONE.split())
)
LAYOUTS = [
    ARTICLE_HTML,
    f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{OTHER}</div><article>{ARTICLE_HTML}</article><footer>© x</footer>",
    f"""<header><h1><a href=/>Site</a></h1>{NAV_LINKS_HTML}</header><div id=cookieBanner><p>{OTHER}</p>
        <button>OK</button></div><main><article>{ARTICLE_HTML}<section id=comments><h3>2 comments</h3>
        <article class=comment><p>{OTHER}</p></article><article class=comment><p>{OTHER}</p>
        </article></section></article><aside><p>{OTHER}</p></aside></main>
        <footer>{OTHER}</footer>""",
    f"""<div class="page with-sidebar"><div class=top>{NAV_LINKS_HTML}</div><div class=post-body>
        <h1>Big news</h1><div>{ONE}</div><div class=sponsored>{OTHER}</div><h2>More</h2>
        <div>{TWO}</div><div class=share><a>Mail</a> <a>Print</a></div></div>
        <div class=sidebar><h3>About us</h3><p>{OTHER}</p></div>
        <form><label>Get our letter</label><input></form></div>""",
    f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div><div class=x4>
        <h3>See also</h3>{NAV_LINKS_HTML}</div></div><div class=x5>© x <a>Terms</a> <a>Privacy</a></div>""",
    f"<table><tr><td>{NAV_LINKS_HTML}<td><div>{ARTICLE_HTML}</div></table><div id=footer>© x</div>",
    f"""<div id=topnav>{NAV_LINKS_HTML}</div><div id=cookiebar>{OTHER}</div><div id=maincontent>{ARTICLE_HTML}
        <div id=commentlist><div><p>{OTHER}</p></div></div><div class=adbox>{OTHER}</div></div>
        <div id=rightsidebar><p>{OTHER}</p></div><div id=sitefooter>© x</div>""",
    f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><h3>Comments (2)</h3>
        <div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div><div class=x4>© x</div>""",
    f"""<nav>{NAV_LINKS_HTML}</nav><article class=commentary><h1>Big news</h1><p>{TEXT_WITH_INLINE_LINKS}</p>
        <h2>More</h2><div><div><p>{TWO}</p></div></div></article><footer>© x</footer>""",
]

HEAD = "<h1>Big news</h1>"
FIRST = f"<p>{ONE}</p>"
SECOND = f"<p>{TWO}</p>"
# Keys are markup with misleading class or id names, or with boilerplate that has no container of
# its own. Values are the heading expected between the two paragraphs.
MISLEADING_LAYOUTS = {
    f'<article class="post has-comments">{HEAD}{FIRST}{SECOND}</article>': "",
    f'{HEAD}<div class="layout has-sidebar">{FIRST}{SECOND}<aside>{OTHER}</aside></div>': "",
    f"<article>{HEAD}{FIRST}<section id=government-response><h2>Government response</h2>{SECOND}"
    "</section></article>": "Government response ",
    f"<article>{HEAD}{FIRST}<section id=legal-status>{SECOND}</section></article>": "",
    f"<article>{HEAD}{FIRST}<h2 id=side-effects>Side effects</h2>{SECOND}"
    "</article>": "Side effects ",
    f"<div>{HEAD}{FIRST}{SECOND}<h3>Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div>": "",
    f"<article>{HEAD}{FIRST}{SECOND}<span class=cookie-notice>We use cookies.</span></article>": "",
    f"<article>{HEAD}{FIRST}<p>Advertisement</p>{SECOND}</article>": "",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(table(spark, [], PAGES_SCHEMA))


def extract_texts(spark, extractor, htmls):
    pages_df = table(
        spark, [(i, None, html) for i, html in enumerate(htmls)], PAGES_SCHEMA
    )
    return [row["text"] for row in records(extract_main_text(pages_df, extractor))]


def test_extracts_same_article_from_every_layout(spark, extractor):
    assert extract_texts(spark, extractor, LAYOUTS) == [
        f"Big news {ONE} More {TWO}"
    ] * len(LAYOUTS)


def test_keeps_content_with_misleading_names_and_drops_unwrapped_boilerplate(
    spark, extractor
):
    pages = [
        f"<nav>{NAV_LINKS_HTML}</nav>{markup}<footer>© x</footer>"
        for markup in MISLEADING_LAYOUTS
    ]
    expected = [
        f"Big news {ONE} {heading}{TWO}" for heading in MISLEADING_LAYOUTS.values()
    ]
    assert extract_texts(spark, extractor, pages) == expected


def test_drops_nodes_with_zero_log_odds(extractor):
    untrained_extractor = MainTextExtractor(
        extractor.names, BoostedTrees(*np.empty((3, 0)))
    )
    assert untrained_extractor.main_texts([ARTICLE_HTML]) == [""]


def test_generalizes_to_unseen_layouts(spark, extractor):
    def get_labelled_text(html):
        forest = DomForest([html])
        is_labelled = forest.has("text") & (forest.above(forest.has("labelled")) > 0)
        return " ".join(itertools.compress(forest.texts, is_labelled))

    pages = [generate_labelled_page(seed) for seed in range(10_000, 10_300)]
    extracted = extract_texts(
        spark, extractor, [page.replace(LABEL_ATTRIBUTE, "") for page in pages]
    )
    assert (
        np.mean(
            [text == get_labelled_text(page) for text, page in zip(extracted, pages)]
        )
        > 0.85
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a\n\t b<b>c</b> <i>d<br>e<p>f", ["a bc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2 &",
            ["<p> &amp; é😀\u00a01 < 2 &"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p hidden>x<p>a<span style='display: none'>y</span><button>z</button>",
            ["a"],
        ),
        ("<b><p>a</b>b</p><a>c<a>d", ["ab", "cd"]),
        pytest.param(f"&#{'9' * 5000};", ["\ufffd"], id="endless reference"),
        ("<![odd[ x ]]></div>a<ul><li>b<li>c</ul>d<a href='", ["a", "b", "c", "d"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    assert [text for text in DomForest([html]).texts if text] == blocks


@pytest.mark.parametrize(
    "html, named",
    [
        ("<div id=usercomments>a</div>", True),
        ("<div id=commentary>a</div>", False),
        ("<section><h2>12 Comments</h2><p>a</section>", True),
        ("<div><p>a</p><h2>Comments</h2><p>b</div>", False),
        ("<div><h1>Comments</h1><p>a</div>", False),
        ("<h2>Comments</h2><p>a", False),
    ],
)
def test_detects_comment_section_by_compound_name_or_leading_heading(html, named):
    assert DomForest([html]).has("named_comment").any() == named


def test_returns_text_for_every_edge_case_row(spark):
    long_html = f"<article><h1>Long</h1>{f'<p>{ONE}' * 3000}</article>"
    nested_html = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p> </p>"),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    pages_df = with_clashing_columns(
        table(spark, [*rows, (4, "u", nested_html)], PAGES_SCHEMA), "text", "features"
    )
    texts = [
        row["text"]
        for row in records(extract_main_text(pages_df, fit_extractor(pages_df)))
    ]
    assert texts == [
        "",
        "",
        "",
        *["Long" + f" {ONE}" * 3000] * 2,
        f"Big news {ONE} More {TWO}",
    ]


def test_decode_finds_optimal_consistent_labelling():
    rng = np.random.default_rng(0)
    labellings = np.array(
        [(True, *rest) for rest in itertools.product([False, True], repeat=8)]
    )
    for _ in range(50):
        parents = np.append(0, rng.integers(np.arange(1, 9)))
        log_odds = rng.normal(size=9)
        consistent = labellings[(labellings <= labellings[:, parents]).all(axis=1)]
        assert (
            decode(parents, log_odds) == consistent[(consistent @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(5, 6000))
    labels = (features[0] > 0.3) != (features[1] + features[2] > 0)
    trees = fit_trees(features[:, :4000], labels[:4000], BoostingConfig())
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.94


def test_empty_input_returns_no_rows(spark, extractor):
    assert extract_texts(spark, extractor, []) == []
