"""Main text of pages that are made up for these tests."""

from odd_documents import prose

from pubsheets.llm import page_text

MENU = '<div id=top><ul><li><a href="/a">Home</a><li><a href="/b">News &amp; more</a></ul></div>'
PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="no-nav">{menu}
<div class='cookie-notice'>We use cookies</div><article><header><h1>{title}</h1></header><p>One <b>bold</b>
&lt;tag&gt; caf&eacute;&nbsp;x<br>next<p class=lead>{text}<ul><li>first<li>second</ul><!-- no > text -->
<aside>Read also</aside><form><input value=">">Search</form><div class="share">Share</div>
<section id="comments"><article class="comment"><p>Nice!</p></article></section></article><footer>&copy; me</footer></body></html>"""


def texts(source):
    return [line for piece in page_text.read_page(source)[1] for line in piece["text"].split("\n")]


def test_marked_article():
    page = PAGE.format(menu=MENU, title="A  title", text="Two.")
    assert texts(page) == ["A title", "One bold <tag> café x next", "Two.", "first", "second"]


def test_markup_that_breaks_off_or_is_odd():
    assert texts("a < b<p>c<br><p title=\"x>y\" data-x='>'>d</p >e") == ["a < b", "c", "d", "e"]
    assert texts("<p>kept<script>if (a</b>) x</script> on<!-- <p>gone") == ["kept on"]
    assert texts("<p>kept<a href='open") == ["kept"]
    assert texts("<p>can't <i title=don't>stop</i><!--> now") == ["can't stop now"]
    assert texts("</div></p>x<nav>menu<div>more</nav>y") == ["x", "y"]
    assert texts("<p hidden>no<p>yes &amp;lt; &am") == ["yes &lt; &am"]
    assert texts("") == texts("<div></div>") == texts("<script>") == []
    assert texts("<div>x" * 3000) == ["x"] * 3000


def test_parts_that_a_site_repeats_go(spark):
    # No article is marked here and nothing is labelled, so only repetition tells the template.
    def page(i, menu="<div>Home News</div>"):
        return f"<body>{menu}<div class=text><p>{prose(i, 30)}</p><p>Yes.</p></div><div>Written by the team</div>"

    pages = [(i, f"https://Big.example/{i}", page(i)) for i in range(30)]
    pages += [(100 + i, f"http://small.example?{i}", page(i)) for i in range(3)]
    pages += [(200 + i, f"http://copies.example/{i}", page(7)) for i in range(40)]
    pages += [(300, None, page(1)), (301, "http://big.example/x", None), (302, "http://big.example/", ""), (0, "https://big.example/0", page(0))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr(
        "*", "1 as site", "'old' as text", "2 as `a.b`", "3 as `row`")
    got = page_text.extract_text(table)
    assert got.columns == ["page_id", "url", "site", "a.b", "row", "text"]
    rows = [(r["page_id"], r["text"]) for r in got.collect()]
    assert len(rows) == len(pages)
    for i, text in rows:
        whole = [f"{prose(i % 100 if i < 200 else 7 if i < 300 else 1, 30)}", "Yes."]
        expected = whole if i < 100 else [] if i in (301, 302) else ["Home News", *whole, "Written by the team"]
        assert text == "\n".join(expected), i
    assert page_text.extract_text(table.limit(0)).count() == 0


def test_sentences_that_articles_share_stay(spark):
    page = "<div>menu {0}</div><article><p>{1}</p><p>All rights reserved.</p><div>Read more on our site</div></article>"
    rows = [(i, "http://a.example/", page.format(i % 2, prose(i, 20))) for i in range(40)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {i: f"{prose(i, 20)}\nAll rights reserved." for i, *_ in rows}
