"""Tests for HTML block splitting, LSTM gradients and main text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest

from shoptrail.llm import jobs, main_text
from shoptrail.llm.html_blocks import compute_ancestor_distances, split_blocks
from shoptrail.llm.lstm import BiLstm
from shoptrail.llm.page_labels import label_by_markup
from shoptrail.llm.page_roles import read_blocks
from shoptrail.sources.tables import open_table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import make_pages_df, generate_text, read_table_rows
from tests.llm.sites import SITE_TEMPLATES, generate_page

LINKS = "<ul><li><a href=/>{m0}</a><li><a href=/a>{m1}</a><li><a href=/b>{m2}</a></ul>"
STORY = "<h1>{title}</h1><p>{p0}</p><p>{p1}</p><h2>{sub}</h2><p>{p2}</p>"
# Hand-written layouts. The last two have no semantic tags or descriptive class names or IDs.
LAYOUTS = {
    "semantic": f"""<body class="has-sidebar"><header><h1>{{m0}}</h1><nav>{LINKS}</nav></header>
        <main><article>{STORY}</article><section id="comments"><h3>Comments</h3>
        <article class="comment-body"><p>{{n1}}</p></article></section></main>
        <aside><p>{{n2}}</p></aside><form><label>Email</label><input></form>
        <footer>{{n0}}</footer>""",
    "named": f"""<div id="cookieBanner">{{n0}} <button>OK</button></div>
        <div class="top-menu">{LINKS}</div><div class="entry-content"><h1>{{title}}</h1>
        <p>{{p0}}<div class="ad-slot">{{n1}}</div>
        <p>{{p1}}<h2>{{sub}}</h2><p>{{p2}}</div><div class="commentList"><div><p>{{n2}}</div></div>
        <div id="site_footer">{{n1}}</div>""",
    "wrapped": f"""<form><div class="menu">{LINKS}</div><div class="page with-sidebar">
        <div class="post">{STORY}</div><div class="widget">{{n0}}</div></div></form>""",
    "tabular": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>&copy; {{m0}} {{m1}}</table>",
    "anonymous": f"""<div class="x1">{LINKS}</div><div class="x2">{STORY}</div>
        <div class="x3">{LINKS}</div>
        <div class="x4">&copy; 2031 {{m0}}. All rights reserved.</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, small):
    return main_text.train(open_table(spark, small, "pages"))


@pytest.fixture(scope="module")
def mixed_labeller(spark):
    pages = [
        (n, None, generate_page(site, 1000 + n)[0])
        for n, site in enumerate([*SITE_TEMPLATES] * 20)
    ]
    return main_text.train(make_pages_df(spark, pages))


def marked_article(page: str) -> str:
    parts = re.split(
        r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n\n".join(filter(None, texts))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n<b>b</b>c&nbsp;&amp;lt; <br>d<p>e", ["a bc &lt; d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<div>a<p>b</p>c</div></div>d", ["a", "b", "c", "d"]),
        ('<ul><li>a<li><a title="x>y">b</a></ul>1 < 2', ["a", "b", "1 < 2"]),
        (
            "<![weird]><p>&#x1F600;&#" + "9" * 5000 + ";<svg><text>no</text></svg>",
            ["😀\ufffd"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ('<p>a<span hidden>b</span> <i style="display: none">c</i>d', ["a d"]),
    ],
    ids=["inline", "unread", "nested", "implied", "broken", "deep", "invisible"],
)
def test_split_blocks_returns_visible_text(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_ancestor_distances_are_relative_to_anchor_parent():
    blocks = split_blocks(
        "<p>a<div><p>b<div><p>c<ul><li>d</ul></div><div><p>e</div></div><p>f"
    )
    assert list(compute_ancestor_distances(blocks, 2)) == [2, 1, 0, 0, 1, 2]
    assert list(compute_ancestor_distances(blocks, 0)) == [0] * 6


@pytest.mark.parametrize(
    ("page", "labels"),
    [
        (
            "<nav>a</nav><main><div><p>the story</div><div><p>b</div></main>",
            [False, True, None],
        ),
        (
            "<article><p>the story</article><article><p>b</article><p>c",
            [True, None, False],
        ),
        (
            "<h1>a</h1><article><h1>b</h1><p>c<p class=adbox>d</article>",
            [False, True, True, False],
        ),
        ("<div><p>a</div><footer>b</footer>", [False, False]),
        ("", []),
    ],
)
def test_blocks_are_labelled_only_when_markup_is_unambiguous(page, labels):
    assert label_by_markup(read_blocks(page)) == labels


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    lstm = BiLstm(4, 3, rng, np.float64)
    inputs = rng.normal(size=(9, 4))
    labels = rng.random(9) < 0.5

    def compute_loss() -> float:
        logits = lstm.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    input_grads, param_grads = lstm.gradients(inputs, lengths, labels)
    for array, gradient in zip(
        [inputs, *lstm.parameters()], [input_grads, *param_grads]
    ):
        baseline_loss = compute_loss()
        delta = rng.normal(0, 1e-7, array.shape)
        array += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_lstm_context_is_bidirectional_and_isolated_per_sequence():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 3])
    lstm = BiLstm(4, 3, rng, np.float64)
    inputs = rng.normal(size=(8, 4))
    baseline_logits = lstm.logits(inputs, lengths)
    inputs[2] += 1
    assert (
        list(lstm.logits(inputs, lengths) != baseline_logits)
        == [True] * 5 + [False] * 3
    )


def test_job_extracts_article_element_text(spark, medium):
    pages = read_table_rows(medium, "pages", "page_id", "url", "html")
    expected = [(*row, text := marked_article(page), len(text)) for *row, page in pages]
    assert_same_rows(rows_of(jobs.extract_articles(spark, medium)), expected)


def test_extracts_exact_text_from_unseen_crawl(labeller, large):
    pages = [page for (page,) in read_table_rows(large, "pages", "html")]
    assert list(map("\n\n".join, labeller.main_blocks(pages))) == list(
        map(marked_article, pages)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_unseen_layouts(labeller, layout):
    word_counts = dict(
        title=6, p0=70, p1=9, sub=3, p2=40, n0=12, n1=45, n2=25, m0=1, m1=2, m2=1
    )
    template_values = [
        {
            name: generate_text(20 * page + n, count)
            for n, (name, count) in enumerate(word_counts.items())
        }
        for page in range(40)
    ]
    extracted = labeller.main_blocks(
        [LAYOUTS[layout].format(**fields) for fields in template_values]
    )
    matches = [
        blocks == list(fields.values())[:5]
        for blocks, fields in zip(extracted, template_values)
    ]
    assert np.mean(matches) >= 0.95


@pytest.mark.parametrize("site", SITE_TEMPLATES)
@pytest.mark.parametrize("trained", ["labeller", "mixed_labeller"])
def test_extracts_text_from_seen_and_unseen_sites(request, trained, site):
    pages, articles = zip(*(generate_page(site, seed) for seed in range(100)))
    extracted = request.getfixturevalue(trained).main_blocks(list(pages))
    assert (
        np.mean([blocks == article for blocks, article in zip(extracted, articles)])
        >= 0.95
    )


def test_extract_handles_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    long_html = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    short_row = (None, None, "<article><p>Just this.")
    rows = [
        (1, "u", None),
        (2, "", ""),
        (3, "u", "<nav><a>Home</a></nav>"),
        (4, "u", long_html),
        short_row,
    ]
    texts = ["", "", "", "\n\n".join(paragraphs), "Just this."]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(
        rows_of(main_text.extract(make_pages_df(spark, rows * 2), labeller)),
        expected * 2,
    )


def test_training_on_empty_crawl_returns_usable_labeller(spark):
    empty_df = make_pages_df(spark, [])
    labeller = main_text.train(empty_df, layouts=100, steps=60)
    assert main_text.extract(empty_df, labeller).isEmpty()
    page = f"<nav><a>Home</a></nav><article><p>{generate_text(1, 50)}</article>"
    assert labeller.main_blocks([page]) == [[generate_text(1, 50)]]
