import html
import os
import re

from logsieve.llm import wrappers

COLUMNS = "page_id long, url string, html string, text string"


def _got(df):
    return {r.page_id: r.text for r in wrappers.extract_main_text(df).collect()}


def test_pages_with_an_article(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    want = {}
    for r in df.collect():
        body = re.search(r"<article>(.*?)</article>", r.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", body[1]) if body else []
        lines = (" ".join(html.unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in blocks)
        want[r.page_id] = "\n".join(x for x in lines if x)
    assert _got(df) == want


def test_wrapper_finds_the_text_without_an_article_tag(spark):
    page = (
        "<html><body><div class='top menu'>Home</div><div id=story><h2>Title {0}</h2><p>Some words {0} &amp; more"
        "<p>Second   <b>part</b>{1}<div class='comments'><p>Nice one</div></div><div class=sidebar>Links</div></body>"
    )
    rows = [(i, "http://a.example/x", page.format(i, " <ul><li>extra</ul>" * (i % 2)), "x") for i in range(6)]
    got = _got(spark.createDataFrame(rows, COLUMNS))
    assert got[2] == "Title 2\nSome words 2 & more\nSecond part"
    assert got[3] == "Title 3\nSome words 3 & more\nSecond part\nextra"


def test_alignment_marks_optional_and_repeated_groups():
    a, b = (wrappers.skeleton(wrappers.parse(p)) for p in ("<div><h1>a</h1><p>x<p>y</div>", "<div><h1>b</h1><ul></ul><p>z</div>"))
    parts = wrappers.align(a, b).children[0].children
    assert [(e.tag, e.optional, e.repeated) for e in parts] == [("h1", False, False), ("ul", True, False), ("p", False, True)]


def test_lines_of_the_template_are_left_out(spark):
    page = "<body><article><h1>Title {0}</h1><p>Story {0} of many words<p>Own part {0}<div class=legal>All rights kept</div></article></body>"
    rows = [(i, "http://a.example/x", page.format(i), "x") for i in range(5)]
    rows += [(10 + i, "http://copies.example/x", page.format(1), "x") for i in range(2)]
    got = _got(spark.createDataFrame(rows, COLUMNS))
    assert got[3] == "Title 3\nStory 3 of many words\nOwn part 3"
    assert got[10] == got[11] == "Title 1\nStory 1 of many words\nOwn part 1\nAll rights kept"


def test_shared_headings_stay_with_their_text(spark):
    page = (
        "<article><h1>Title {0}</h1><h2>Background</h2><h3>At first</h3><p>A story {0} of many words, one for each page"
        "<h2 class=law>Legal</h2><div class=legal>All rights kept</div></article>"
    )
    rows = [(i, "http://a.example/x", page.format(i), "x") for i in range(4)]
    want = "Title 3\nBackground\nAt first\nA story 3 of many words, one for each page"
    assert _got(spark.createDataFrame(rows, COLUMNS))[3] == want


def test_menus_at_any_depth_are_left_out(spark):
    page = "<body>" + "<div>" * 160 + "<p>Story {0} <b>of</b> many words<nav><ul><li>Home</ul></nav>and its end {0}" + "</div>" * 160
    rows = [(i, "http://a.example/x", page.format(i), "x") for i in range(4)]
    assert _got(spark.createDataFrame(rows, COLUMNS))[2] == "Story 2 of many words\nand its end 2"


def test_unclosed_and_stray_tags_take_linear_time():
    page = wrappers.parse("<div><b>" * 50_000 + "</i></p><p>x</p>" * 50_000)
    assert len(wrappers.text_lines(page)) == 50_000


def test_names_do_not_drop_the_article(spark):
    marked = "<body class='has-sidebar'><article><p>Story {0}</article><div class=sidebar>Links {0}</div></body>"
    plain = "<body class='has-sidebar'><div class='page no-comments'><p>A longer story {0} without a tag of its own</div><div class=sidebar>Links {0}</div></body>"
    rows = [(i, "http://a.example", marked.format(i), "x") for i in range(3)] + [(10 + i, "http://b.example", plain.format(i), "x") for i in range(3)]
    got = _got(spark.createDataFrame(rows, COLUMNS))
    assert got[1] == "Story 1" and got[11] == "A longer story 1 without a tag of its own"


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "x" + "</div>" * 5000
    rows = [(1, None, None, "x"), (2, None, "", "x"), (3, "no host", "plain < text &lt;b&gt;", "x"), (None, "http://b.example", "<p>a<script>if (a<b) {}</script> <!-- c --> b", None), (5, "http://c.example", deep, "")]
    assert _got(spark.createDataFrame(rows, COLUMNS)) == {1: "", 2: "", 3: "plain < text <b>", None: "a b", 5: "x"}
    assert wrappers.extract_main_text(spark.createDataFrame([], COLUMNS)).count() == 0
