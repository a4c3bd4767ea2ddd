"""Main text of made-up pages with every kind of clutter."""

from __future__ import annotations

import time

from aidledger.llm.pages import extract_text, page_blocks
from tests.llm.conftest import prose

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li>One<li>Two</ul></nav><!-- note <p>no</p> -->
<div class="ad">Buy %(i)d</div><div class='cookie-notice'>We use cookies</div><div id="strap">Same %(i)d</div>
<article><header><h1>Head&amp;line %(i)d</h1></header><p><b>First %(text)s<br>line <i>goes</i>
 on<p>Second&nbsp;&lt;b&gt; part</p><aside>Aside</aside><form><p>Your name</p></form>
<section id="comments"><p>Nice!</p></section></article><footer>&copy; site</footer></body></html>"""


def test_article_without_clutter(spark):
    rows = [(i, f"https://a.example.com/{i}", PAGE % {"i": i, "text": prose(i, 5)}, "x") for i in range(3)]
    rows += [(7, None, None, ""), (8, "", "", ""), (9, "//b", "plain &eacute;  text", ""), (9, "//b", "plain &eacute;  text", "")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 7 and texts[7] == texts[8] == "" and texts[9] == "plain é text"
    for i in range(3):
        assert texts[i] == f"Same {i}\nHead&line {i}\nFirst {prose(i, 5)} line goes on\nSecond <b> part"


def test_what_a_site_repeats_goes(spark):
    page = "<div><div class=x>All rights {}</div><div class=y>{}</div><div class=z>{}</div></div>"
    rows = [(i, "http://c/", page.format(i % 2, prose(i, 9), "same"), 1) for i in range(40)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, dull int")
    assert {r.page_id: r.text for r in extract_text(table).collect()} == {i: prose(i, 9) for i in range(40)}
    assert extract_text(table.limit(0)).count() == 0


def test_repeated_notices_go_inside_articles_and_on_small_sites(spark):
    page = "<article><div class=x>Read our guide</div><p>{0}</p></article><div class=y>Call us</div>"
    rows = [(i, "//small/", page.format(prose(i, 9))) for i in range(6)]
    rows += [(i, "//copies/", page.format(prose(100, 9))) for i in range(10, 40)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert [texts[i] for i in range(6)] == [prose(i, 9) for i in range(6)]
    assert {texts[i] for i in range(10, 40)} == {f"Read our guide\n{prose(100, 9)}\nCall us"}


def test_names_of_wrappers_and_body(spark):
    pages = ["<body class='has-sidebar'><nav>Menu</nav><div class='menu'>Menu</div>{}<div class=ad>Buy</div></body>".format(part)
             for part in ("<div class='layout has-sidebar'><article><p>{0}</article></div><div class=related><article>More</article></div>",
                          "<div class='no-sidebar'><main><p>{0}</main></div>", "<div id='no-sidebar'><p>{0}</div>",
                          "<article class='with-comments'><div class='no-share'><p>{0}</div></article>")]
    rows = [(i, f"//h{i}", page.format(prose(i, 20))) for i, page in enumerate(pages)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: prose(i, 20) for i in range(len(pages))}


def test_unclosed_and_stray_tags():
    assert [t for _, t in page_blocks("a < b <p>x</div>y<ul><li>1<li>2</ul>z<script>never")] == ["a < b", "x", "y", "1", "2", "z"]


def test_scripts_and_stray_signs_lose_no_text():
    page = ("<script>for(i=0;i<n;i++){f(i)} t='</p>'</script><p>One</p><SCRIPT>a<b</SCRIPT ><p>if a <b and it's so</p><p>Two &lt; 3</p>"
            "<p title=\"a > b\" data-x='<p>'>Three</p><p>x < y > z</p><!--> <p>Four</p><textarea><p>no</textarea><p>5 <6 and <!here")
    assert [t for _, t in page_blocks(page)] == [
        "One", "if a <b and it's so", "Two < 3", "Three", "x < y > z", "Four", "5 <6 and <!here"]


def test_time_grows_with_the_page():
    for part in ("<b", "<b a='", "<!", "<div>x", "<div>", "</p", "<b =", "<p>a</div>", "&amp", "<!--"):
        start = time.perf_counter()
        assert sum(1 for _ in page_blocks(part * 20_000)) >= 0
        assert time.perf_counter() - start < 5


def test_shared_headings_stay_with_their_text(spark):
    page = ("<body class='postid-{0}'><div id='post-{0}'><article><h1>{1}</h1><h2>Ingredients</h2><ul><li>{2}</ul><h2>Method</h2><p>{3}</p>"
            "<div class=tip>Rate this recipe</div><h3>Share</h3><div class=share>Mail</div></article><div class=x>Call us</div></div></body>")
    texts = [[prose(i, 3), prose(100 + i, 8), prose(200 + i, 12)] for i in range(8)]
    rows = [(i, "//food/", page.format(i, *t)) for i, t in enumerate(texts)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"{a}\nIngredients\n{b}\nMethod\n{c}" for i, (a, b, c) in enumerate(texts)}
