import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan, generate_text
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm import dom, extraction
from tillwise.llm.tree_model import Forest, TreeModel


def generate_labelled_page(seed):
    """Return an annotated HTML page and its main text.

    User comments are generated the same way as article paragraphs, so their text looks alike.
    """
    rng = random.Random(seed)

    def generate_paragraphs(max_count):
        return [
            generate_text(rng.random(), rng.choice([1, 8, 60]))
            for _ in range(rng.randint(1, max_count))
        ]

    title = generate_text(seed, 5)
    body = generate_paragraphs(6)
    menu = "".join(f'<li><a href="/">{word}</a>' for word in title.split())
    boilerplate = [
        f"<nav><ul>{menu}</ul></nav>",
        f"<div><ul>{menu}</ul></div>",
        f'<div class="cookie-notice">{generate_paragraphs(1)[0]}</div>',
        f"<footer><p>{generate_paragraphs(1)[0]}</footer>",
    ]
    comments = f'<div id="comments" data-content="0"><p>{"<p>".join(generate_paragraphs(5))}</div>'
    tag, css_class = rng.choice([("article", ""), ("main", ""), ("div", "post")])
    inner_html = f"<h1>{title}</h1><p>{'<p>'.join(body)}{comments * rng.randint(0, 1)}"
    parts = [
        *rng.sample(boilerplate, 3),
        f'<{tag} class="{css_class}" data-content="1">{inner_html}</{tag}>',
    ]
    return "".join(rng.sample(parts, 4)), " ".join([title, *body])


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns({name: F.lit(0) for name in ("text", "order", "nodes")})


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, None, generate_labelled_page(i)[0]) for i in range(200)]
    return extraction.train(create_pages_df(spark, [*rows, (None, None, None)]))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> &amp;&nbsp;\n c<br>d<p>&#233;", ["ab & c d", "é"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<div>b</div>c</span></p></div></div>d", ["a", "b", "c", "d"]),
        (
            'a<div hidden><div>x</div>y</div>b<span style="display: none">z</span>c',
            ["a", "bc"],
        ),
        ("<ul><li hidden>x<li>a</ul><p hidden>y<p>b<![odd]]> 1 < 2", ["a", "b 1 < 2"]),
        ('<span class="cap">a</span>b<ins class="ad">c</ins>d', ["ab", "c", "d"]),
        ('<pre>a <span class="comment"># b</span></pre>', ["a # b"]),
    ],
)
def test_parse_extracts_visible_text_blocks(html, blocks):
    assert [node.text for node in dom.parse(html) if node.text] == blocks


def test_elements_with_omitted_end_tags_parse_as_siblings():
    nodes = dom.parse("<ul><li><p>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>")
    assert {
        (node.tag, node.depth) for node in nodes if node.tag in ("li", "tr", "td")
    } == {
        ("li", 2),
        ("tr", 2),
        ("td", 3),
    }


def test_body_element_can_be_annotated():
    nodes = dom.parse('<body data-content="1">a<nav data-content="0">b</nav><p>c')
    assert [node.text for node in nodes if node.text and node.label] == ["a", "c"]


def test_features_are_independent_of_other_pages_in_batch():
    pages = [
        "<p>a<p>b",
        "<h2>t</h2><div>a</div>",
        "<h1>t</h1>",
        "",
        generate_labelled_page(1)[0],
    ]
    per_page_features = np.concatenate(
        [extraction.ParsedPages([html]).features() for html in pages]
    )
    assert (extraction.ParsedPages(pages).features() == per_page_features).all()


def test_sum_product_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    forest = Forest(
        np.array([0, 0, 0, 1, 1, 4, 6, 6, 8]), np.array([0, 1, 1, 2, 2, 3, 0, 1, 0])
    )
    features = rng.integers(3, size=(9, 2))
    has_edge = forest.depths > 0
    crf = TreeModel(rng.normal(size=3), rng.normal(size=(3, 2, 2)))
    labellings = np.array(list(product([0, 1], repeat=9)))
    edge_scores = crf.edge_weights[
        features[:, 0], labellings[:, forest.parents], labellings
    ]
    weights = np.exp(
        labellings @ crf.feature_weights[features].sum(axis=1) + edge_scores @ has_edge
    )
    log_partition, marginals, _ = crf.sum_product(forest, features)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(weights @ labellings / weights.sum())


def test_extracts_held_out_pages_accurately_without_shuffle(spark, model):
    held_out = {i: generate_labelled_page(i) for i in range(1000, 1200)}
    rows = [
        (i, None, html.replace("data-content", "x"))
        for i, (html, _) in held_out.items()
    ]
    extracted_df = extraction.extract(create_pages_df(spark, rows), model)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert (
        sum(row.text == held_out[row.page_id][1] for row in extracted_df.collect())
        >= 198
    )


def test_handles_edge_case_pages(spark, model):
    html, text = generate_labelled_page(7)
    long_html = f"<article><h1>end</h1>{f'<p>{generate_text(1, 50)}' * 5000}"
    nested_html = f"{html}<nav>{'<div>' * 3000}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<"),
        (None, "u", html),
        (None, "u", html),
    ]
    extracted_df = extraction.extract(
        create_pages_df(spark, [*rows, (4, "u", long_html), (5, "u", nested_html)]),
        model,
    )
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", ""),
        (None, "u", text),
        (None, "u", text),
    ]
    expected += [(4, "u", "end" + f" {generate_text(1, 50)}" * 5000), (5, "u", text)]
    assert_same_rows(rows_of(extracted_df), expected)


def test_empty_tables(spark, model):
    assert extraction.extract(create_pages_df(spark, []), model).collect() == []
    untrained_model = extraction.train(create_pages_df(spark, []))
    assert (
        extraction.extract(create_pages_df(spark, [(1, "u", "<p>a")]), untrained_model)
        .first()
        .text
        == ""
    )
