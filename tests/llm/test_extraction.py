import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from paytally.llm.queries import page_main_texts, read_table
from paytally.llm.web.dom import parse
from paytally.llm.web.extraction import extract_main_text, main_texts, train_extractor
from paytally.llm.web.features import FEATURE_COUNT, Forest
from paytally.llm.web.layouts import composed_page
from paytally.llm.web.tree_model import TreeModel, log_likelihood_gradient, sum_product
from tests.llm.corpus import generate_text

# All pages below, including their notices and reader comments, are synthetic test data.
ONE = generate_text(1, 70)
TWO = generate_text(2, 40)
NOISE = generate_text(3, 25)
BODY = f"<h1>The title</h1><p>{ONE}</p><p>Ok.</p><p>{TWO}</p>"
TEXT = f"The title {ONE} Ok. {TWO}"
LINKS = "<ul>" + "<li><a href=/>Home page</a>" * 5 + "</ul>"
COMMENT = f'<div class="comment"><b>Sam</b><p>{generate_text(4, 90)}</p></div>'

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f"<section id=comments>{COMMENT * 3}</section></main><aside><p>{NOISE}</aside>"
        f"<form><label>Mail</label><button>Go</button></form><footer>{NOISE}</footer>",
        TEXT,
    ),
    "class names": (
        f'<div id="cookieBanner">{NOISE}</div><div class="top-menu">{LINKS}</div>'
        f'<div class="post-body">{BODY}</div><div class="sidebar"><p>{NOISE}</p></div>',
        TEXT,
    ),
    "anonymous boxes": (
        f'<div class="c1">{LINKS}</div><div class="c2">{NOISE}</div><div class="c3">{BODY}</div>'
        f'<div class="c4"><div><p>{NOISE}</p></div><div><p>{NOISE}</p></div></div>'
        "<div>© 2020</div>",
        TEXT,
    ),
    "layout table": (f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{NOISE}</table>", TEXT),
    "no container": (f"<nav>{LINKS}</nav>{BODY}<footer>{NOISE}</footer>", TEXT),
    "no heading": (
        f"<div>{LINKS}</div><div>{ONE}<br><br>{TWO}</div><div>© 2020</div>",
        f"{ONE} {TWO}",
    ),
    "boxes for paragraphs": (
        f"<div>{LINKS}</div><div><div>{ONE}</div><div>{TWO}</div><div>{ONE}</div></div>"
        "<div>©</div>",
        f"{ONE} {TWO} {ONE}",
    ),
    "clutter inside": (
        f'<article><header><h1>The title</h1></header><p>{ONE} <span class="ad">{NOISE}</span></p>'
        f'<div class="advert"><p>{NOISE}</p></div><p>Ok.<aside>{NOISE}</aside><p>{TWO}</p>'
        f'<footer>{NOISE}</footer><div class="comments">{COMMENT}</div></article>',
        TEXT,
    ),
    "advert longer than the article": (
        f"<article>{BODY}<div class=ad><p>{generate_text(5, 600)}</div></article><footer>{NOISE}</footer>",
        TEXT,
    ),
    "comments as inner articles": (
        f"<article>{BODY}<section>{f'<article><p>{NOISE}</p></article>' * 3}</section></article>",
        TEXT,
    ),
    "compound names and labels": (
        f"<article>{BODY}<div class=adslot>{NOISE}</div><div aria-label=Advertisement>{NOISE}</div>"
        f"<div id=cookiebar>{NOISE}</div><ol class=commentlist><li>{NOISE}</ol></article>",
        TEXT,
    ),
    "custom elements": (
        f"<site-header>{NOISE}</site-header><main>{BODY}<p>a<x-y>b</x-y></p>"
        f"<app-comments><p>{NOISE}</p></app-comments></main>",
        f"{TEXT} ab",
    ),
    "headings that sound like clutter": (
        f"<article>{BODY}<h2 id=legal-notice>Legal notice</h2><p>a</p>"
        "<section><header><h2>More</h2></header><p>b</p></section></article>",
        f"{TEXT} Legal notice a More b",
    ),
    "misleading wrapper": (
        f'<form><div class="has-sidebar"><article>{BODY}</article><aside>{NOISE}</aside></div>'
        "</form>",
        TEXT,
    ),
    "many comments": (
        f"<article><p>Brief.</p></article><div>{COMMENT * 500}</div>",
        "Brief.",
    ),
    "rich article": (
        f"<nav>{LINKS}</nav><article>{BODY}<h2>More</h2><ul><li>a<li>b</ul>"
        "<blockquote>c</blockquote><table><tr><td>d<td>e</table><pre> f\n g</pre>"
        "<p>see <a href=/>this long link</a></article>",
        f"{TEXT} More a b c d e f g see this long link",
    ),
    "markup": (
        "<title>T</title><style>p{}</style>"
        "<article><p>un<b>bro</b>ken &amp;lt; &#233;&eacute;<br>\n x"
        '<script>var a="</p>";</script><!-- <p>no --><span hidden>no</span><p>1 < 2',
        "unbroken &lt; éé x 1 < 2",
    ),
    "plain text": ("Just  some words.", "Just some words."),
    "only clutter": (
        f"<nav>{LINKS}</nav><div class=ad>{NOISE}</div><footer>{NOISE}</footer>",
        "",
    ),
    "very long": (f"<article>{f'<p>{TWO}' * 5_000}</article>", " ".join([TWO] * 5_000)),
    "very deep": (f"{'<div>' * 3_000}<article>{BODY}</article>", TEXT),
    "broken": (f"<![x]></div></p><p>a &#{'9' * 5_000}; b<a href='", "a � b"),
}


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_extractor(read_table(spark, sample_tables, "pages"))


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    expected = set()
    for page in pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert (
        set(map(tuple, page_main_texts(spark, str(data_dir / "sf0.1")).collect()))
        == expected
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_layout(model, layout):
    page, expected = PAGES[layout]
    assert list(main_texts(model, [page.encode()])) == [expected]


@pytest.mark.parametrize("inside", [False, True])
def test_removes_tagged_boilerplate_regardless_of_text_length(model, inside):
    tags = "aside,form,footer,nav,div class=ad,div class=notice,div id=comments".split(
        ","
    )
    pages, expected = [], []
    for tag, article_words, boilerplate_words, has_title in product(
        tags, [1, 20, 400], [1, 20, 400], [0, 1]
    ):
        text = generate_text(6, article_words)
        boilerplate = (
            f"<{tag}><p>{generate_text(7, boilerplate_words)}</p></{tag.split()[0]}>"
        )
        suffix = f"{boilerplate}</article>" if inside else f"</article>{boilerplate}"
        pages.append(
            f"<nav>{LINKS}</nav><article>{'<h1>Title</h1>' * has_title}<p>{text}</p>{suffix}"
        )
        expected.append("Title " * has_title + text)
    assert list(main_texts(model, [page.encode() for page in pages])) == expected


def test_accuracy_on_held_out_layouts(model):
    forest = Forest([parse(composed_page(seed)) for seed in range(10_000, 10_400)])
    is_correct = (model.marginals(forest) > 0.5) == (forest.labels() == 1)
    assert np.average(is_correct, weights=forest.shares) > 0.97


def test_handles_null_empty_and_duplicate_pages(tables, model):
    pages_df = tables.pages([(None, None), (1, ""), (2, "<p>a"), (2, "<p>a")])
    extracted_df = extract_main_text(
        pages_df.withColumn("text", pages_df.page_id), model
    )
    actual = [(row.page_id, row.text) for row in extracted_df.collect()]
    assert actual == [(None, ""), (1, ""), (2, "a"), (2, "a")]


@pytest.fixture
def small():
    page = '<nav>a</nav><div data-main="1">bb<p>c</p><p data-main="0">d</p></div>'
    forest = Forest([parse(page)])
    return forest, TreeModel(
        np.random.default_rng(0).normal(0, 0.4, (FEATURE_COUNT, 3))
    )


def enumerate_labellings(forest, model):
    """Return all label assignments for a single tree and their probabilities."""
    log_potentials = model.log_potentials(forest, forest.features())
    states = np.array(list(product([0, 1], repeat=len(log_potentials))))
    parent_states = states[:, forest.parents]
    parent_states[:, 0] = 1
    weights = np.exp(
        log_potentials[np.arange(len(log_potentials)), parent_states, states].sum(
            axis=1
        )
    )
    return states, weights / weights.sum()


def test_message_passing_matches_enumeration(small):
    forest, model = small
    states, probabilities = enumerate_labellings(forest, model)
    assert model.marginals(forest) == pytest.approx(probabilities @ states)
    joint = sum_product(forest, model.log_potentials(forest, forest.features()))
    assert joint.sum(axis=(1, 2)) == pytest.approx(1)


def test_gradient_matches_finite_differences(small):
    forest, model = small
    step = np.random.default_rng(1).normal(0, 1e-6, model.weights.shape)

    def log_likelihood(weights):
        states, probabilities = enumerate_labellings(forest, TreeModel(weights))
        return np.log(probabilities[(states == forest.labels()).all(axis=1)].item())

    gradient = log_likelihood_gradient(
        model, forest, forest.features(), forest.labels()
    )
    delta = log_likelihood(model.weights + step) - log_likelihood(model.weights - step)
    assert delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)
