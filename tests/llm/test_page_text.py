"""Main text of web pages: small pages by hand, stored pages against their article. All pages are made up."""

import html
import os
import re

import pytest

from popstats.llm.page_text import blocks, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="content"><h1>A &amp; B</h1><p>One <b>bold</b>
 word<br>next<p>Two &lt;3 <script>var t="</p>";</script>end<ul><li>x<li>y</ul>
<form><input>Search</form><div id="comments"><p>First!</div></div><footer>&copy; site"""


def texts(page):
    return [text for _, text in blocks(page)]


def test_blocks_of_a_page():
    assert texts(PAGE) == ["A & B", "One bold word next", "Two <3 end", "x", "y"]


def test_broken_markup():
    for page, want in {
        "": [], "plain": ["plain"], "a < b <c": ["a < b"], "<p>a<!-- x": ["a"], "<script>x": [], "<p title='>'>a</p>b": ["a", "b"],
        "</p></div>a": ["a"], "<div><p>a</div>b": ["a", "b"], "<main><p>a</main><p>b": ["a"], "&nbsp;": [], "<table><tr><td>1<td>2": ["1", "2"],
    }.items():
        assert texts(page) == want, page


def test_layout_names_do_not_hide_the_article():
    for page, want in {
        "<div class=content-sidebar-wrap><main><p>Story</main><div class=sidebar>Tips</div></div>": ["Story"],
        "<div class=no-sidebar><p>A long story</div><div class=related>More</div>": ["A long story"],
        "<div>Call us</div><article class='post comment-open'><p>A long story</article>": ["A long story"],
        "<article><p>Story</article><div id=comments><article>First of all, thank you</article></div>": ["Story"],
        "<p>A long story<div class=related><article>One</article><article>Two</article></div>": ["A long story"],
    }.items():
        assert texts(page) == want, page


def test_teasers_in_article_elements_do_not_replace_the_story():
    assert texts("<div><p>A long story<p>with an end</div><article class=card>Next</article>") == ["A long story", "with an end", "Next"]
    assert texts("<div>Tip</div><article><p>A long story</article>") == ["A long story"]


def test_length_does_not_decide():
    for page, want in {
        "<div class=ad>Buy our very long list of things</div><article><h1>A</h1></article>": ["A"],
        "<div class=ad>Buy our very long list of things</div><article></article>": [],
        "<div>Tips of the day, at length</div><article><p>A</article>": ["A"],
        "<p>A<div class=related><article>One long teaser</article></div>": ["A"],
    }.items():
        assert texts(page) == want, page


def test_articles_inside_forms_stay():
    for page, want in {
        "<form id=page><nav>Menu</nav><div><p>Story</div></form>": ["Story"],
        "<form><article><p>Story</article></form>": ["Story"],
        "<p>Story<form><label>Name</label><p>Hint</form>": ["Story"],
        "<form><article><p>Story<form class=subscribe>Mail</form></article></form>": ["Story"],
        "<div class=sidebar-page><article><h1>Title</h1><p>Story</article></div>": ["Title", "Story"],
    }.items():
        assert texts(page) == want, page


def site(spark, bodies, host="a.example"):
    rows = [(i, f"http://{host}/{i}", x, "clash") for i, x in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, paths string")


def test_content_repeated_over_a_site_is_removed(spark):
    bodies = [f"<div class=box>Call us today</div><div><p>Story {i}<p>more</div>" for i in range(20)]
    got = {r["page_id"]: r["text"] for r in main_text(site(spark, bodies)).collect()}
    assert got == {i: f"Story {i}\nmore" for i in range(20)}


def test_a_site_without_telling_names_gives_its_articles(spark):
    # A made-up site whose class names mean nothing: a menu, an advert with two lines and a closing line.
    page = "<div class=a1><div>Home</div><div>Shop</div></div><div class=b2><h2>Sale</h2><p>Half price</div>{}<div class=c3>Bye</div>"
    articles = [[f"Title {i}", *(f"Line {i} {j}" for j in range(i % 4))] for i in range(30)]
    bodies = [page.format("<div class=d4><h1>" + x[0] + "</h1>" + "".join(f"<p>{y}" for y in x[1:]) + "</div>") for x in articles]
    got = {r["page_id"]: r["text"] for r in main_text(site(spark, bodies)).collect()}
    assert got == {i: "\n".join(x) for i, x in enumerate(articles)}


def test_copies_and_single_pages_keep_their_text(spark):
    assert {r["text"] for r in main_text(site(spark, ["<p>Same"] * 5)).collect()} == {"Same"}
    assert [r["text"] for r in main_text(site(spark, ["<p>One"])).collect()] == ["One"]


def test_copies_beside_other_pages_keep_their_text(spark):
    for article in ("<article id=post-{0}><p>Story {0}", "<article class=post-{0}><p>Story {0}"):
        bodies = [article.format(i) for i in (1, 1, 2, 3, 4)]
        assert [r["text"] for r in main_text(site(spark, bodies)).orderBy("page_id").collect()] == [f"Story {i}" for i in (1, 1, 2, 3, 4)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_stored_pages_give_their_article(spark, folder):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "pages.parquet"))
    pages = {r["page_id"]: r["html"] for r in df.collect()}
    got = main_text(df).collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search(r"<article>(.*?)</article>", pages[r["page_id"]] or "", re.S)
        parts = re.split(r"</?(?:h1|p)>", article[1]) if article else []
        lines = [" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", x))).split()) for x in parts]
        assert r["text"] == "\n".join(filter(None, lines))
        assert r["n_chars"] == len(r["text"])
    assert main_text(df.limit(0)).collect() == []
