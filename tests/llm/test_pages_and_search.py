"""Main text of pages and exact top-k search.  Pages and vectors are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from patronage.llm import maxscore, queries
from patronage.llm.main_text import extract_main_text, main_text, shared_lines, text_lines


def common(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(3000):
        a, b = ([*draw.choices("abcde", k=draw.randint(0, 9))] for _ in range(2))
        shared, rest = sorted(shared_lines(a, b)), iter(b)
        assert len(shared) == common(a, b) and all(a[i] in rest for i in shared)


def test_main_text_with_and_without_an_article(spark):
    article = (
        "<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='ad box'>buy</div><article><h1>A &amp;  b</h1>"
        "<p>one <b>two</b><br>three<p>four</p><script>x('</p>')</script><div id=comments><p>first!</p></div></article><footer>f</footer>"
    )
    plain = "<body><div>Site name</div><p>{}</p><div>All rights</div><form>send</form></body>"
    pages = [
        (1, "http://a.com/x/1", plain.format("own &lt;text&gt;")), (2, "http://a.com/x/2", plain.format("other")), (3, "http://b.com/1", article),
        (4, "http://b.com/2", article), (5, "http://c.com/", None), (6, None, ""), (6, None, ""), (7, "http://d.com", "just text & more"),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, site string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = extract_main_text(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = {r["page_id"]: r["text"] for r in rows}
    story = "A & b one two three four"
    assert got == {1: "own <text>", 2: "other", 3: story, 4: story, 5: "", 6: "", 7: "just text & more"}
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert extract_main_text(table.where("false")).count() == 0


def test_text_after_a_script_with_a_comparison_stays():
    page = "<script>for(i=0;i<n;i++)f('</p>');</SCRIPT ><article>story</article><style>a<b</style><p>end<script>x<y"
    assert text_lines(page) == [(2, "story"), (1, "end")]


def test_an_article_stays_whatever_is_wrapped_around_it():
    story = "<div class=menu>menu</div>{}<p>story</p><div class=comments><article>first!</article></div></article><aside><article>teaser</article></aside>"
    for start in ("<div class='site has-sidebar'>", "<div class='no-comments'>", "<form id=aspnetForm>", "<form><div class=widget>", ""):
        for article in ("<article>", "<article class='post no-sidebar'>"):
            assert main_text(text_lines(start + story.format(article)), []) == "story"


def test_neighbours_show_which_articles_are_template():
    """Made-up pages whose teasers are article elements without any mark."""
    teasers = "<section><article>Read this too</article><article>And this</article></section>"
    one, two, lists = (text_lines(f"<nav>menu</nav>{x}") for x in (
        f"<article><h1>One</h1><p>the first story</article>{teasers}", f"<article><h1>Two</h1><p>the second story</article>{teasers}",
        "<article><h1>One</h1><p>the first story</article><article>a longer story than the first one</article>",
    ))
    assert (main_text(one, two), main_text(two, one)) == ("One the first story", "Two the second story")
    assert main_text(one, one) == "One the first story"  # the same article at two addresses
    assert main_text(lists, one) == "One the first story a longer story than the first one"


def test_copies_of_a_page_without_an_article_keep_their_text(spark):
    page = "<body><div>Site name</div><p>{}</p></body>"
    pages = [(n, f"http://a.com/{n}", page.format(text)) for n, text in enumerate(["own", "own", "other", "other", "third"])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {0: "own", 1: "own", 2: "other", 3: "other", 4: "third"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_neighbours_match_the_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(queries.embedding_neighbours(spark, data_dir), data_dir, queries.EMBEDDING_NEIGHBOURS_SQL)


def test_search_with_ties_sparse_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "SHARD", 40)
    monkeypatch.setattr(maxscore, "QUERIES", 3)
    draw = np.random.default_rng(1)
    vectors = {i: np.where(draw.random(6) < 0.5, 0, draw.integers(-3, 4, 6)).astype(float).tolist() for i in range(120)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0]), (904, []), (5, vectors[5])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = maxscore.top_k(maxscore.integer_vectors(table, scale=1), F.col("vec_id") % 10 == 0, k=7).collect()
    vectors[904] = [0.0] * 6
    for query in range(0, 120, 10):
        best = sorted((-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)[:7]
        own = sorted((r["rank"], -r["score"], r["vec_id"]) for r in got if r["query_id"] == query)
        assert own == [(n + 1, *row) for n, row in enumerate(best)]
    assert maxscore.top_k(maxscore.integer_vectors(table.where("false")), F.col("vec_id") % 10 == 0).count() == 0


def test_stray_quotes_in_tags_and_items_left_open():
    """Made-up pages with markup that browsers accept."""
    text = lambda page: main_text(text_lines(page), [])
    assert text("""<article><p title="5" wide">story</p><p data-x=it's>more</p><p title="a > b">end</p></article>""") == "story more end"
    assert text("""<article><ul><li class="share">share me<li>keep</ul><p>end</p></article>""") == "keep end"
    assert text("<article><p>a</p>" + "<b x='" * 5000) .startswith("a")
