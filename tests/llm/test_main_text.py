"""The main text of web pages. All pages are made up for the tests."""

import random

import pytest

from evotrace.llm import main_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="nav">
<header><p>Site</p></header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article class="post has-sidebar"><header><h1>The &eacute;nd &amp; more</h1></header><p><b>One<br>two.<p>Three &lt;b&gt;
 &#8364;</b>&nbsp;x</p><div class="cookieNotice"><div>We use</div> cookies</div><ul><li>first<li class='share'>Tweet<li>second</ul>
<aside>Side</aside><form><p>Mail <input name=x></p></form><table><tr><td>l<td>r</table><p hidden>h</p>
<section id="comments"><article><p>Nice!</p></article></section><article><p>Nice too</p></article></article><footer>&copy; me</footer>"""


def test_article_without_the_rest():
    found = main_text.lines(ARTICLE)
    assert [x.text for x in found] == ["The énd & more", "One two.", "Three <b> € x", "first", "second", "l", "r"]
    assert {x.scope for x in found} == {main_text.ARTICLE}


@pytest.mark.parametrize("page, text", [
    (None, []), ("", []), (" \n ", []), ("plain", ["plain"]), ("a<b>c</b>d", ["acd"]), ("<p>a <p", ["a"]),
    ("<script>x", []), ("<!-- x", []), ("a</div>b</p>c", ["a", "b", "c"]), ("1 < 2 &amp;amp; 3 > 2", ["1 < 2 &amp; 3 > 2"]),
    ('<p title="a>b">c</p>', ["c"]), ("<form><main><p>all</p></main></form>", ["all"]), ("<div>" * 5000 + "deep", ["deep"]),
])
def test_incomplete_and_odd_markup(page, text):
    assert [x.text for x in main_text.lines(page)] == text


def test_alignment_is_longest():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for k, y in enumerate(b):
                row[k + 1] = last[k] + 1 if x == y else max(last[k + 1], row[k])
        return row[-1]

    rand = random.Random(4)
    for _ in range(400):
        a, b = (rand.choices("abcdefg"[:rand.randint(1, 7)], k=rand.randint(0, 30)) for _ in range(2))
        found = [a[k] for k in sorted(main_text.common(a, b))]
        rest = iter(b)
        assert len(found) == length(a, b) and all(x in rest for x in found)


def page(i, body):
    return f"<div>Welcome to the site</div><div>Topics</div>{body}<div>Item {i}</div><div>Imprint and privacy</div>"


@pytest.mark.parametrize("coalesce", ["true", "false"])     # false: neighbours lie in several tasks
def test_neighbours_give_the_template(spark, coalesce, request):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda: spark.conf.unset(setting))
    spark.conf.set(setting, coalesce)
    story = "".join(f"<p>Paragraph {k} of a story that two pages tell.</p>" for k in range(30))
    rows = [(i, f"http://Host.example/en/{i:03}?x={i % 2}", page(i, f"<p>Story number {i}</p>"), "x") for i in range(40)]
    rows += [(50, "http://copies.example/a", page(1, story), "x"), (51, "http://copies.example/b", page(1, story), "x"),
             (60, "http://alone.example/", page(60, "<p>Alone</p>"), "x"), (61, None, page(61, "<p>Lost</p>"), "x"),
             (62, "http://host.example/en/000", None, "x"), (None, "http://host.example/en/001", "", "x"),
             (70, "http://marked.example/1", f"<div>Top</div><article>{story}</article>", "x"),
             (71, "http://marked.example/2", f"<div>Top</div><article>{story}<p>End</p></article><p>Bottom</p>", "x"), rows[3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    result = main_text.main_text(pages).collect()
    found = {r["page_id"]: r["text"] for r in result}
    assert len(result) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in result)
    assert {i: found[i] for i in range(40)} == {i: f"Story number {i}\nItem {i}" for i in range(40)}
    told = [f"Paragraph {k} of a story that two pages tell." for k in range(30)]
    assert found[50] == found[51] == "\n".join(["Welcome to the site", "Topics", *told, "Item 1", "Imprint and privacy"])
    assert found[60].split("\n")[2] == "Alone" and found[61].split("\n")[2] == "Lost" and found[62] == found[None] == ""
    assert found[70] == "\n".join(told) and found[71] == "\n".join([*told, "End"])


def test_no_pages(spark):
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
