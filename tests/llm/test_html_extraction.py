"""Tests for leaf block parsing, CRF inference and main text extraction on unseen pages."""

import html
import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulseloom.llm import queries
from pulseloom.llm.crf import LinearChainCRF, forward_backward
from pulseloom.llm.html_blocks import Block, parse_leaf_blocks
from pulseloom.llm.html_extraction import extract_main_text, fit_extractor, main_text
from pulseloom.llm.html_layouts import generate_labelled_pages
from tests.llm.support import records
from tests.support import make_df

# A synthetic news page with reader comments.
NEWS_PAGE = """<html><head><title>Tides</title><script>let a = "<p>no</p>";</script></head>
<body class="has-sidebar"><div id="cookieNotice">We use cookies on this site. Accept them all?</div>
<div class="site-header"><h1><a href="/">Coast Daily</a></h1></div>
<div class="container"><div class="post-content">
<h2>Why tides turn</h2>
<p>The moon pulls the sea, and the <a href="/s">sea</a> follows it twice a day.
<div class="ad-banner">Buy a boat today, and get the oars for nothing.</div>
<p>Short.</p><ul><li>Spring tides are high<li>Neap tides are low</ul></div>
<div id="comments"><p>I have lived by the sea for forty years and never knew this.</p></div>
<div class="sidebar"><p>Our writer has reported on the coast since the paper began.</p></div></div>
<form><p>Get our letter every week.</p><button>Join</button></form><footer>&copy; Coast</footer>"""


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p> a \n\t b<b>c</b> &amp;lt; &#x41;&eacute;<br>d", ["a bc &lt; Aé d"]),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        ("<p><b>a<br><p>b</b></i> c</p></div>", ["a", "b c"]),
        (
            "<title>t</title><style>p{}</style><!-- <p>x --><svg><text>y</text></svg>z",
            ["z"],
        ),
        (
            "<p>a<noscript><p>x</p></noscript><span hidden>y</span><p>1 < 2",
            ["a", "1 < 2"],
        ),
        ("<![if odd]><![x[y]]>a<p", ["a"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["inline", "nested", "unclosed", "unseen", "hidden", "declarations", "deep"],
)
def test_parses_leaf_blocks(markup, texts):
    assert [
        block.text.removesuffix("<p") for block in parse_leaf_blocks(markup)
    ] == texts


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    blocks = [Block("", [str(step)], bool(rng.integers(2))) for step in range(6)]
    pair_scores = transitions[[int(block.adjoining) for block in blocks[1:]]]
    paths = np.array(list(itertools.product([0, 1], repeat=6)))
    path_weights = np.exp(
        paths @ scores + pair_scores[range(5), paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )

    crf = LinearChainCRF(dict(zip("012345", scores.tolist())), transitions.tolist())
    assert crf.decode(blocks) == paths[path_weights.argmax()].tolist()
    unary_marginals, pairwise_marginals = forward_backward(
        scores[:, None], pair_scores[:, None]
    )
    assert unary_marginals[:, 0] == pytest.approx(
        path_weights @ paths / path_weights.sum()
    )
    both_positive = paths[:, :-1] * paths[:, 1:]
    assert pairwise_marginals[:, 0, 1, 1] == pytest.approx(
        path_weights @ both_positive / path_weights.sum()
    )


def test_accuracy_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_labelled_pages(spark, 200, seed=1), model
    ).collect()
    assert np.mean([row.text == row.main_text for row in rows]) >= 0.9


def test_extracts_main_text_without_semantic_tags(model):
    assert main_text(NEWS_PAGE, model).split("\n") == [
        "Why tides turn",
        "The moon pulls the sea, and the sea follows it twice a day.",
        "Short.",
        "Spring tides are high",
        "Neap tides are low",
    ]


def test_learns_layout_conventions_from_custom_labels(spark):
    rng = random.Random(0)
    pairs = [(str(rng.random()), str(rng.random())) for _ in range(20)]
    labelled_pages = [
        (f"<article>{article}</article><aside>{aside}</aside>", aside)
        for article, aside in pairs
    ]
    custom_model = fit_extractor(
        make_df(spark, labelled_pages, "html string, main_text string")
    )
    assert main_text("<article>no</article><aside>yes</aside>", custom_model) == "yes"


def test_handles_edge_case_pages(spark, model):
    long_html = "<article>" + "<p>A sentence of the article.</p>" * 20_000
    edge_cases = [
        (1, None, "x"),
        (2, "", None),
        (3, long_html, "x"),
        *[(None, "<nav>Home</nav>", "x")] * 2,
    ]
    pages_df = make_df(spark, edge_cases, "page_id bigint, html string, TEXT string")
    rows = records(extract_main_text(pages_df, model), "page_id")
    assert [len(row["text"].splitlines()) for row in rows] == [0, 0, 20_000, 0, 0]
    assert list(rows[0]) == ["page_id", "html", "text"]
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_extracts_articles_from_supplied_pages(spark, corpus_dir):
    expected = {}
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    rows = queries.html_extraction(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
