"""Tests for leaf block parsing, the BiLSTM, and main text extraction from held-out pages."""

import html
import random
import re

import numpy as np
import pytest

from tests.comparing import column, records, run_sql, collect_tuples
from tests.llm.rows import prose, with_conflicting_columns
from tillbook.llm.bilstm import BiLstm
from tillbook.llm.html_blocks import extract_leaf_blocks
from tillbook.llm.html_extraction import fit_block_labeller
from tillbook.llm.queries import main_texts
from tillbook.operators.stacking import create_local_table

LAYOUTS = {
    "semantic": (
        "<header><h2>{slogan}</h2><nav>{links}</nav></header>"
        "<div class='cookie-notice'>{notice}</div><main><article>"
        "<header><h1>{title}</h1></header>{first}<div class='ad'>{advert}</div>{rest}"
        "<section id='comments'>{comments}</section></article></main><aside><p>{teaser}</p></aside>"
        "<form><label>{slogan}</label></form><footer>{notice}</footer>"
    ),
    "named": (
        "<div id='topMenu'>{links}</div><div class='wrap has-sidebar'><div class='entry-content'>"
        "<h2>{title}</h2>{first}{rest}</div><div class='sidebar'><p>{teaser}</p></div></div>"
        "<div class='comment-list'>{comments}</div><div class='footer'>{notice}</div>"
    ),
    "anonymous": (
        "<div class='a1'>{slogan}</div><div class='a2'>{links}</div><table><tr><td>{advert}<td>"
        "<h3>{title}</h3>{first}{rest}</table>"
        "<div class='a3'><p>{teaser}</p></div><div>{notice}</div>"
    ),
}


def generate_page(seed, layout):
    """Generate a random page and return its HTML and expected main text."""
    rng = random.Random(seed)

    def random_sentence(min_words, max_words):
        return prose(rng.random(), rng.randint(min_words, max_words)) + "."

    title = random_sentence(3, 8)[:-1]
    paragraphs = [random_sentence(15, 90) for _ in range(rng.randint(3, 9))]
    paragraphs.insert(2, random_sentence(1, 3))
    markup = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        links="".join(
            f"<li><a href='/'>{random_sentence(1, 2)}</a>"
            for _ in range(rng.randint(2, 7))
        ),
        comments="".join(
            f"<article><p>{random_sentence(5, 80)}</article>"
            for _ in range(rng.randint(0, 4))
        ),
        **{
            name: random_sentence(3, 20)
            for name in ("slogan", "notice", "advert", "teaser")
        },
    )
    return markup, "\n".join([title, *paragraphs])


def pages(spark, htmls):
    return create_local_table(spark, enumerate(htmls), "page_id long, html string")


def extraction_accuracy(labeller, layout):
    htmls, expected = zip(*(generate_page(seed, layout) for seed in range(1000, 1100)))
    return np.mean(
        [actual == text for actual, text in zip(labeller.texts(htmls), expected)]
    )


@pytest.fixture(scope="module")
def labeller(spark):
    htmls = [generate_page(seed, layout)[0] for seed in range(40) for layout in LAYOUTS]
    return fit_block_labeller(pages(spark, [*htmls, None, ""]))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word</p><p> </p>", ["a bold word"]),
        ("<p>&lt;i&gt; &amp;amp; &#233;&#x41;&nbsp;x", ["<i> &amp; éA x"]),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->text",
            ["text"],
        ),
        ("<p><b>open<br><p>next</div></p>tail", ["open", "next", "tail"]),
        (
            "<ul><li>one<li>two</ul><p hidden>no<p style='display: none'>no<p>yes",
            ["one", "two", "yes"],
        ),
        ("<a title='a > b'>x</a><![odd]>y 1 < 2", ["xy 1 < 2"]),
        ("<p>one <script>x()</script>sen<span hidden>no</span>tence", ["one sentence"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_leaf_blocks(markup, blocks):
    assert [block.text for block in extract_leaf_blocks(markup)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    initial_weights = BiLstm.untrained(4, 3, rng).weights
    weights = {name: values.astype(float) for name, values in initial_weights.items()}
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    sample_weights = rng.random(9)

    def compute_loss(name, step):
        predicted = BiLstm(weights | {name: weights[name] + step}).probabilities(
            features, lengths
        )
        return -np.sum(
            sample_weights * np.log(np.where(labels, predicted, 1 - predicted))
        )

    gradients = BiLstm(weights).gradients(features, lengths, labels, sample_weights)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert np.sum(gradients[name] * step) == pytest.approx(
            central_difference, rel=1e-4
        )


def test_feature_change_affects_its_whole_sequence_and_no_others():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 3])
    network = BiLstm.untrained(4, 8, rng)
    features = rng.normal(size=(10, 4))
    baseline = network.probabilities(features, lengths)
    features[4] += 1
    changed = np.abs(network.probabilities(features, lengths) - baseline) > 1e-9
    assert changed.tolist() == [False] * 2 + [True] * 5 + [False] * 3


@pytest.mark.parametrize("layout", LAYOUTS)
def test_exact_match_accuracy_on_held_out_pages(labeller, layout):
    assert extraction_accuracy(labeller, layout) >= 0.95


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_generalizes_to_unseen_layouts_with_semantic_markup(spark, sample_dir, layout):
    labeller = fit_block_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    assert extraction_accuracy(labeller, layout) >= 0.95


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [prose(seed, 30) + "." for seed in range(3000)]
    long_page = f"<nav><a>menu</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    htmls = [
        None,
        "",
        "<script>only()</script>",
        "<nav><a>menu</a></nav>",
        long_page,
        long_page,
    ]
    extracted_df = labeller.extract(
        with_conflicting_columns(pages(spark, htmls), "text")
    )
    assert collect_tuples(extracted_df, "page_id", "text") == list(
        enumerate([""] * 4 + ["\n".join(paragraphs)] * 2)
    )


def test_extracts_article_nested_in_boilerplate_wrapper(labeller):
    article_html = f"<article class='comments-open'><header><h1>Title</h1></header><p>{prose(0, 60)}."
    markup = f"<form><div class='page-sidebar'>{article_html}</article><p>{prose(1, 20)}.</div></form>"
    assert labeller.texts([markup]) == [f"Title\n{prose(0, 60)}."]


def test_untrained_labeller_keeps_all_blocks(spark):
    untrained_labeller = fit_block_labeller(pages(spark, []))
    assert column(untrained_labeller.extract(pages(spark, [])), "text") == []
    assert untrained_labeller.texts(["<nav>a</nav><p>b"]) == ["a\nb"]


def test_extracts_article_text_from_sample_pages(spark, large_sample_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in run_sql(large_sample_dir, "FROM pages")
    }
    actual = records(main_texts(spark, large_sample_dir))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
