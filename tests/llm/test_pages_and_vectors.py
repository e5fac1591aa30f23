"""Main text of web pages and exact vector search."""

import math
import time
from itertools import product

import numpy as np
import pytest

from harvestry.llm import page_text, vector_search
from harvestry.llm.page_blocks import leaf_blocks
from tests.llm import written_pages


def test_held_out_pages_are_labelled_right():
    weights, wrong, blocks = page_text.trained(), 0, 0
    for page, labels in page_text.labelled(range(50_000, 50_200)):
        wrong += sum(a != b for a, b in zip(page_text.decode(page, weights), labels))
        blocks += len(labels)
    assert wrong < 0.01 * blocks


def test_blocks_of_untidy_markup():
    html = "<p>a <b>b&amp;c<br>d<p title='x>y'>e\n f<script>if (a<b) '</p>'</script> g<!-- h --><div hidden>i</div>1 < 2 &am"
    assert [b.text for b in leaf_blocks(html)] == ["a b&c d", "e f g", "i", "1 < 2 &am"]
    assert leaf_blocks("") == leaf_blocks("<div><br></div>") == leaf_blocks("<script>x") == []


@pytest.mark.parametrize("pages, least", [(written_pages.PAGES, 1.0), (written_pages.UNSEEN, 0.95)])
def test_pages_written_by_hand(pages, least):
    right = []
    for html, text in pages.values():
        blocks = leaf_blocks(html)
        right += [main == (b.text in text) for b, main in zip(blocks, page_text.decode(blocks, page_text.trained()))]
        assert set(text) <= {b.text for b in blocks}
    assert sum(right) >= least * len(right)


def test_the_labelling_is_the_best_of_all():
    weights = page_text.trained()
    for page, _ in page_text.labelled(range(60_000, 60_030)):
        blocks = page[:9]
        alone = [sum(weights.get(f, 0.0) for f in page_text.features(b)) for b in blocks]

        def score(labels):
            return sum(s for s, l in zip(alone, labels) if l) + sum(weights.get(f"->{a}{b}", 0.0) for a, b in zip(labels, labels[1:]))

        best = max(map(score, product((0, 1), repeat=len(blocks))))
        assert math.isclose(score(list(map(int, page_text.decode(blocks, weights)))), best, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("html, texts", [
    ("<p title='don't'>One's<p>Two's", ["One's", "Two's"]), ('<p class="a"">First.<p>Second.', ["First.", "Second."]),
    ("<p>a<!-->b<p>c", ["ab", "c"]), ("<noscript><p>y</p>z", ["y", "z"]), ('<p a="x>One<p>Two', ["One", "Two"]),
    ("<title>x<p>y", ["y"]), ("1 < 2 <3 a<", ["1 < 2 <3 a<"]), ("a<b x='1>2'>c</b>", ["ac"]), ("<p>a</ p>b</>c", ["abc"]),
])
def test_broken_markup_loses_no_text(html, texts):
    assert [b.text for b in leaf_blocks(html)] == texts


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<a x='", "<b><p>", "<noscript>", "<!--", "<", "<p x=", "<li><b>x", "</a"])
def test_a_megabyte_of_broken_tags_takes_seconds(piece):
    started = time.process_time()
    leaf_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 20


def test_a_head_without_an_end_tag_hides_no_text():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><script>x</script>"
    body = "<body class=b><p>First.</p><p>Second.</p></body></html>"
    whole = leaf_blocks(f"{head}</head>{body}")
    assert [b.text for b in whole] == ["First.", "Second."]
    assert leaf_blocks(head + body) == whole
    assert [b.text for b in leaf_blocks(f"{head}<p>First.<p>Second.")] == ["First.", "Second."]


def test_page_text(spark):
    # A made-up page.
    page = """<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>
      <article><h1>A title here</h1><p>First   part of the text, long enough.</p><p>Second part.</p></article>
      <div class="comments"><div class="comment"><p>I disagree with that.</p></div></div><footer>&copy; 2020 us</footer></body></html>"""
    rows = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", "x"), (1, page, "old")], "page_id int, html string, text string")
    got = sorted((r.page_id, r.text) for r in page_text.extract_text(rows).collect())
    text = "A title here\nFirst part of the text, long enough.\nSecond part."
    assert got == [(1, text), (1, text), (2, ""), (3, "")]


def test_nearest_vectors_match_comparing_all(spark):
    r = np.random.default_rng(0)
    made = [[float(x) for x in v] for v in r.normal(0, 0.2, (3000, 8)).round(2)]
    made[100:200] = [made[50]] * 100  # many ties
    rows = list(enumerate(made)) + [(5000, None), (5001, [1.0, None]), (5002, [math.nan] * 8), (5003, [math.inf] * 8), (50, made[50])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    x = np.floor(256 * np.array(made))
    for q in range(0, 3000, 50):
        scores = x @ x[q]
        best = [v for v in np.lexsort((np.arange(3000), -scores)) if v != q][:5]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == best and mine.score.tolist() == scores[best].tolist()
    assert set(got.query_id) == set(range(0, 3000, 50))


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in vector_search.nearest(vectors, vectors).collect())
    assert got == [(0, 1, 50, 131072), (50, 1, 0, 131072)]
    assert vector_search.nearest(vectors.where("vec_id < 0"), vectors).count() == 0


def test_vectors_without_a_key_take_no_part(spark):
    large = 9007199254740993
    rows = spark.createDataFrame([(None, [9.0]), (large, [1.0]), (large + 1, [2.0])], "vec_id long, embedding array<double>")
    got = vector_search.nearest(rows, rows.where(f"vec_id = {large}")).collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(large, large + 1, 256 * 512)]
