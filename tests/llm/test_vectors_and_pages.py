"""Vector searches against a full scan, and page texts on made-up layouts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashbasis.llm import inner_products, page_text, vector_graph
from cashbasis.llm.page_blocks import page_blocks


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of different lengths, with equal, null, zero and non-finite ones."""
    random = np.random.default_rng(0)
    rows = [(i, (v * random.exponential()).tolist()) for i, v in enumerate(random.normal(size=(600, 8)))]
    rows += [(600 + i, rows[5][1]) for i in range(40)] + [(5, rows[5][1]), (None, rows[6][1])]
    rows += [(700, None), (710, [1.0, None]), (720, [float("nan")] * 8), (730, [float("inf")] * 8), (740, [0.0] * 8)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>")


def full_scan(vectors, step: int, k: int, zero: bool) -> dict:
    rows = {r.vec_id: r.vector for r in vectors.collect() if r.vec_id is not None and r.vector and len(r.vector) == 8}
    rows = {i: np.array(v) for i, v in rows.items() if np.isfinite(v).all() and (zero or any(v))}
    return {
        q: sorted(((-float(rows[q] @ v), i) for i, v in rows.items() if i != q))[:k] for q in rows if q % step == 0
    }


def test_top_inner_products_equal_a_full_scan(vectors):
    found: dict = {}
    for r in inner_products.top_inner_products(vectors, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    expected = full_scan(vectors, 10, 5, zero=True)
    assert found.keys() == expected.keys()
    for q in expected:
        assert np.allclose([s for s, _ in found[q]], [s for s, _ in expected[q]])
    assert inner_products.top_inner_products(vectors.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_graph_search_finds_nine_of_ten(vectors):
    found: dict = {}
    for r in vector_graph.nearest_vectors(vectors, F.col("vec_id") % 10 == 0, 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    expected = full_scan(vectors, 10, 10, zero=False)
    assert found.keys() == expected.keys()
    hits = sum(len(found[q] & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))
    assert vector_graph.nearest_vectors(vectors.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_blocks_of_broken_markup():
    page = "<p>One &amp;\n two<br>three<p><b>Four<script>var x='</p>'</script></b> five<!-- no --><li>six <a href='>'>seven</a>"
    assert [b.text for b in page_blocks(page)] == ["One & two three", "Four five", "six seven"]
    assert page_blocks(None) == page_blocks("") == []


def test_blocks_after_an_open_head_and_a_closed_svg():
    page = (
        "<html><head><title>x</title><style>p {}</style><meta charset=utf-8><body><article><p>One"
        "<svg viewBox='0 0 1 1' href=\"a/b>\" /> two</p><svg><title>no</title></svg><p>three</p></article>"
    )
    blocks = page_blocks(page)
    assert [b.text for b in blocks] == ["One two", "three"]
    assert blocks[0].path == ("html", "body", "article", "p")
    assert page_blocks(page.replace("<body>", "</head><body>")) == blocks


def test_gradients_match_differences():
    random = np.random.default_rng(3)
    labeller = page_text.BlockLabeller()
    inputs, mask = page_text.padded([random.normal(size=(n, page_text.INPUTS)).astype(np.float32) for n in (4, 2)])
    labels = (random.random(mask.shape) < 0.5).astype(np.float32)

    def loss() -> float:
        p = np.clip(labeller.forward(inputs, mask)[0].astype(float), 1e-9, 1 - 1e-9)
        return float(-((labels * np.log(p) + (1 - labels) * np.log(1 - p)) * mask).sum() / mask.sum())

    gradients = labeller.gradients(inputs, mask, labels)
    for name, place in (("inf", (3, 5)), ("inb", (2, 80)), ("ref", (1, 30)), ("reb", (4, 60)), ("out", (7,))):
        kept = labeller.weights[name][place]
        labeller.weights[name][place] = kept + 1e-2
        above = loss()
        labeller.weights[name][place] = kept - 1e-2
        assert np.isclose((above - loss()) / 2e-2, gradients[name][place], atol=2e-3)
        labeller.weights[name][place] = kept


def test_main_text_where_no_page_marks_its_article(spark):
    # Made-up pages of div containers only.
    text = "The {0} boats left the harbour early. Nobody knew when all {0} of them would be back."
    page = (
        "<html><body><div class=menu><a href=/>Home</a></div><div class=content><p>{}</p><p>{}</p></div>"
        "<div class=footer><p>Write to us</p></div></body></html>"
    )
    rows = [(i, f"u{i}", page.format(text.format(i), text.format(i + 1))) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = pages.select("page_id", page_text.main_text(F.col("html"), page_text.learn_labeller(pages)).alias("t")).collect()
    assert all(r.t == f"{text.format(r.page_id)}\n{text.format(r.page_id + 1)}" for r in found)


def test_training_on_long_pages_keeps_their_article():
    blocks = page_blocks("<p>Menu</p>" * 900 + "<article><p>One<p>Two</article>" + "<p>More</p>" * 300)
    part, labels = page_text.around_article(blocks, page_text.marked_article(blocks), np.random.default_rng(0))
    assert len(part) == len(labels) == 200
    assert [b.text for b, x in zip(part, labels) if x] == ["One", "Two"]


def test_main_text_of_other_layouts(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    weights = page_text.learn_labeller(pages)
    body = "<p>The first paragraph of a story that goes on for a while.</p><p>And a second one, with more to say.</p>"
    page = (
        "<html><body><div class='cookie-notice'>We use cookies.</div><ul class=menu><li><a href=/>Home</a></ul>"
        f"<div class='entry-content'>{body}</div><div class=comments><p>Nice story, thanks for it!</p></div>"
        "<div class=sidebar><p>Most read today</p></div><footer>All rights reserved</footer></body></html>"
    )
    found = spark.createDataFrame([(page,), (None,), ("",)], "html string").select(page_text.main_text(F.col("html"), weights).alias("t"))
    assert [r.t for r in found.collect()] == [
        "The first paragraph of a story that goes on for a while.\nAnd a second one, with more to say.", "", "",
    ]


def test_elements_that_only_begin_like_hidden_ones_hide_nothing():
    page = "<main><p>One</p><svg-icon name=a></svg-icon><select-menu></select-menu><p>Two</p><title-bar>Three</title-bar></main>"
    assert [b.text for b in page_blocks(page)] == ["One", "Two", "Three"]
    assert page_blocks("<html class=no-js><body class='single right-sidebar'><p class=lead>Text")[0].path == ("html", "body", "p", "lead")


def test_one_long_page_does_not_widen_the_others(monkeypatch):
    shapes = []
    forward = page_text.BlockLabeller.forward

    def noted(self, inputs, mask, traced=True):
        shapes.append(mask.shape)
        return forward(self, inputs, mask, traced)

    monkeypatch.setattr(page_text.BlockLabeller, "forward", noted)
    monkeypatch.setattr(page_text, "BLOCKS_AT_ONCE", 100)
    random = np.random.default_rng(1)
    pages = [random.normal(size=(n, page_text.INPUTS)).astype(np.float32) for n in (3, 400, 0, 5, 2)]
    together = page_text.BlockLabeller().label(pages)
    assert max(steps * count for steps, count in shapes) == 400  # the long page by itself
    for page, found in zip(pages, together):
        assert len(found) == len(page) and (found == page_text.BlockLabeller().label([page])[0]).all()


def test_lists_tables_and_quotations_belong_to_the_article(spark, data_dir):
    weights = page_text.learn_labeller(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))
    line = "The third sentence of this report has a few more words than the second one."
    page = (
        "<html><body class='single right-sidebar'><nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>"
        f"<article><p>{line}</p><ul><li>First item of the list<li>Second item</ul><p>{line}</p><table><tr><td>Cell one"
        f"<td>42</table><blockquote><p>{line}</p></blockquote><p>{line}</p></article><footer><p>Copyright</p></footer></body></html>"
    )
    found = spark.createDataFrame([(page,)], "html string").select(page_text.main_text(F.col("html"), weights).alias("t")).first().t
    assert found.split("\n") == [line, "First item of the list", "Second item", line, "Cell one", "42", line, line]
