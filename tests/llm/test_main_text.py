"""Main texts of pages whose layouts the model has not seen, and of odd ones."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm import jobs, main_text
from marketlens.llm.page_layouts import Layouts
from marketlens.llm.page_tree import PageTree, features

LONG = "The bridge was closed for two days while engineers looked for cracks, and nobody was hurt. " * 3

# Made-up pages: (html, main text).
PAGES = {
    "blog": (
        f"""<!doctype html><html><head><title>Bridge &mdash; The Daily</title><style>p{{x:1}}</style></head><body>
        <div id="cookie-notice"><p>We use cookies. By staying on this site you agree to this.</p><button>OK</button></div>
        <div class="top-bar"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a><li><a href="/s">Sport</a></ul></div>
        <div class="wrapper"><div class="post-content"><h1>Bridge  closed &amp; checked</h1><p>{LONG}<p>Short one.
        <p>{LONG}<script>var p = "</p>";</script> And <b>then</b> it&nbsp;opened.</p>
        <div class="comments"><h3>2 comments</h3><div class="comment"><b>ann</b><p>I was stuck there all day.</p></div>
        <div class="comment"><b>bob</b><p>Good that they checked it.</p></div></div></div>
        <div class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten tips for rain</a></li><li><a href="/2">A new park</a></li></ul></div>
        </div><div class="site-footer">&copy; 2024 The Daily. <a href="/i">Imprint</a></div></body></html>""",
        f"Bridge closed & checked\n{LONG.strip()}\nShort one.\n{LONG.strip()} And then it opened.",
    ),
    "plain tags": (
        f"""<body><header><a href="/">Logo</a> <nav><a href="/a">A</a> <a href="/b">B</a></nav></header>
        <main><h1>Results</h1><p>{LONG}</p><ul><li>First finding of the report, in full.</li><li>Second finding.</li></ul></main>
        <aside><p>Advertisement: buy two lamps and pay one.</p></aside>
        <form><label>Mail</label><input name=m><button>Send</button></form><footer><p>Contact us by mail.</p></footer>""",
        f"Results\n{LONG.strip()}\nFirst finding of the report, in full.\nSecond finding.",
    ),
}


@pytest.fixture(scope="module")
def model():
    return main_text.fit_page_model(LONG.split())


@pytest.mark.parametrize("name", PAGES)
def test_unseen_layouts(model, name):
    html, text = PAGES[name]
    assert main_text.main_texts([html], model) == [text]


def test_held_out_accuracy(model):
    """Share of characters found and of found characters that are right, on new made-up pages."""
    layouts = Layouts("one two three four, many words of several lengths and some longer sentences".split(), seed=5)
    right = found = there = 0
    for _ in range(200):
        tree = PageTree(layouts.page())
        chosen = main_text.choose_elements(tree.parent, model.trees.log_odds(features(tree, model.evidence)))
        for node, text, _ in tree.blocks:
            main = tree.truth[node] == "1"
            there, found, right = there + len(text) * main, found + len(text) * chosen[node], right + len(text) * (main and chosen[node])
    assert right / there > 0.95 and right / found > 0.95


def test_choice_has_no_contradictions():
    """Inside a part that was left out nothing comes back, however likely it looks."""
    parent = [-1, 0, 1, 2, 3, 1]
    chosen = main_text.choose_elements(parent, [-4, 4, -4, 1, 4, 4])
    assert list(chosen) == [False, True, True, True, True, True]
    chosen = main_text.choose_elements(parent, [-4, 4, -4, -4, 1, 4])
    assert list(chosen) == [False, True, False, False, False, True]


def test_broken_markup():
    tree = PageTree("<p>a<b>b<p>c</i></div> d<table><tr><td>e<td>f</p>g</table>h<br>i &lt;&#233;&gt;<!-- x --><li>j<li>k<script>l")
    assert [text for _, text, _ in tree.blocks] == ["ab", "c d", "e", "fg", "h i <é>", "j", "k"]


def test_odd_rows(spark):
    html = PAGES["blog"][0]
    deep = "<div>" * 5000 + LONG + "</div>" * 5000
    rows = [(1, None, "u", 1), (2, "", "u", 1), (3, "just text", None, 1), (4, html, "u", 1), (4, html, "u", 1), (5, deep, "u", 1)]
    rows += [(6, html.replace("Short one.", LONG * 3000), "u", 1), (None, "<p>", "u", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text int")
    got = main_text.extract_main_text(pages, "html", keep=("page_id", "url")).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r.text for r in got}
    assert by_id[1] == by_id[2] == by_id[None] == ""
    assert by_id[4] == PAGES["blog"][1]
    assert len(by_id[6]) > 3000 * len(LONG)
    assert main_text.extract_main_text(pages.where("false"), "html", keep=("page_id",)).count() == 0


def test_articles_of_the_page_table(spark, data_root):
    """Pages that mark their article give all its text and nothing else."""
    folder = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", F.regexp_extract("html", "(?s)<article>(.*)</article>", 1).alias("a"))
    want = {r.page_id: "\n".join(text for _, text, _ in PageTree(r.a).blocks) for r in pages.collect()}
    got = jobs.page_texts(spark, folder).collect()
    assert {r.page_id: r.text for r in got} == want
    assert all(r.n_chars == len(r.text) for r in got)
