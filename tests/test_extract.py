"""Page tokenising and the projections over it."""

import time

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telarana.functions import html
from telarana.functions.html import parse_page
from telarana.operators import extract


def test_text_title_and_body_rules():
    assert parse_page("<p>x</p>") == {"title": "", "metas": [], "headings": [], "content": "x", "links": []}
    assert parse_page("<title></title>")["title"] is None
    page = parse_page("<title> T </title>")
    assert page["title"] == " T " and page["content"] == "T"
    assert parse_page("<body>a<script>s</script><!--c--><b>b  c</b>")["content"] == "a b  c"
    assert parse_page("<html><head><title>T</title></head><body></body></html>")["content"] == ""
    assert parse_page("<title>a &amp b <i>x</i></title><p>1 < 2 &amp 3")["title"] == "a & b <i>x</i>"
    assert parse_page("<p>1 < 2 &amp 3")["content"] == "1 < 2 & 3"
    assert parse_page("<script>var s = '</p><h1>no</h1>';</script><p>y")["headings"] == []
    assert parse_page("<head><title>T</title></head>stray<body>x</body>after")["content"] == "x after"


def test_malformed_pages_are_read_to_their_end():
    assert parse_page("<![foo[x]]>a")["content"] == "a"
    assert parse_page("<![ x")["content"] == "" and parse_page("a<")["content"] == "a<"
    page = parse_page("<div><h1>Title</div><p>rest <a href='http://a.com/l'>l</a>")
    assert [h["text"] for h in page["headings"]] == ["Title"]
    assert page["content"] == "rest l" and page["links"] == ["http://a.com/l"]
    assert parse_page("<head><noscript>n</noscript><title>T</title></head><body>x")["content"] == "x"
    assert parse_page("<title>x")["title"] == "x"
    assert parse_page("<script>a</script x>b")["content"] == "b"
    assert parse_page("a<!-- open <a href='http://a.com/'>b")["content"] == "a"
    assert parse_page("a<!-- open <a href='http://a.com/'>b")["links"] == []


@given(st.lists(st.sampled_from(["<", ">", "</", "<!--", "-->", "<![", "]]>", "<?", "h1", "title", "script", "a href='", "'", '"', "=", "/", " ", "x", "&amp", "\0", "<body>", "</div>", "<div>"])))
def test_any_markup_gives_a_page(parts):
    page = parse_page("".join(parts))
    assert isinstance(page["content"], str) and all(isinstance(h["text"], str) for h in page["headings"])


def test_headings_and_links():
    page = parse_page('<h1>A<i>B</i></h1><h1></h1><h2>x<a href="http://a.com/q">q</a></h2><p>x')
    assert [(h["level"], h["position"], h["text"]) for h in page["headings"]] == [(1, 1, "A B"), (1, 2, ""), (2, 1, "x q")]
    assert page["links"] == [] and page["content"] == "x"
    links = parse_page('<a href="/r">r</a><a href="http://a.com/q?a=1&amp;b=2">x</a><A HREF="https://a.com/q">'
                       '<a href="HTTP://x.com/">u</a><a href=" http://a.com/s">s</a><a href="mailto:a@b">m</a>'
                       '<a href="//a.com/z">z</a><a>no</a><a href="http://a.com/1" href="http://a.com/2">d</a>')["links"]
    assert links == ["http://a.com/q?a=1&b=2", "https://a.com/q", "http://a.com/1"]


def _parsed(spark, html, url="http://a.com/p"):
    df = spark.createDataFrame([(url, html)], "url string, text string")
    return extract.parse_pages(df)


def test_meta_pivot_and_keywords(spark):
    html = ('<meta name="KEYWORDS" content="a, B ,,a"><meta name=author content=x><meta name=author content=y>'
            '<meta name=author content=""><meta property="description" content="p"><html lang="es">')
    row = extract.page_meta(_parsed(spark, html)).first()
    assert row.keywords == ["a", "B", "", "a"]
    assert row.author == "y" and row.description is None and row.lang is None


def test_page_links_internal_and_all(spark):
    html = ('<a href="/r">r</a><a href="http://a.com/q">1</a><a href="https://a.com/q">2</a>'
            '<a href="http://www.a.com/">3</a><a href="http://a.com/q">4</a>')
    parsed = _parsed(spark, html)
    internal = [(r.position, r.link) for r in extract.page_links(parsed, False).orderBy("position").collect()]
    assert internal == [(1, "http://a.com/q"), (2, "http://a.com/q")]
    every = [r.link for r in extract.page_links(parsed, True).orderBy("position").collect()]
    assert every == ["http://a.com/q", "https://a.com/q", "http://www.a.com/", "http://a.com/q"]


def test_page_records_headers_struct(spark):
    rec = extract.page_records(
        _parsed(spark, "<title>T</title><h1>a</h1><h3>c</h3><h1>b</h1>").withColumn("fetchedAt", F.current_timestamp())
    ).first()
    assert rec.headers.h1 == ["a", "b"] and rec.headers.h3 == ["c"] and rec.headers.h2 is None
    assert rec.title == "T" and rec.baseDomain is False


def test_links_and_headings_tokenise_each_page_once(spark):
    pages = spark.createDataFrame(
        [("http://a.com/", "<h1>h</h1><a href='http://a.com/x'>x</a><a href='http://b.com/'>b</a>"), ("http://a.com/e", "")],
        "url string, text string",
    )
    parsed = extract.parse_pages(pages)
    for df in (extract.page_links(parsed, all_links=True), extract.page_links(parsed), extract.page_headings(parsed)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
    assert sorted(r.link for r in extract.page_links(parsed, all_links=True).collect()) == ["http://a.com/x", "http://b.com/"]
    assert [r.link for r in extract.page_links(parsed).collect()] == ["http://a.com/x"]


def test_hidden_elements_case_and_whitespace():
    page = parse_page(
        "<!--<title>c</title><h1>c</h1><a href='http://a.com/c'>c</a>-->"
        "<SCRIPT><title>s</title></SCRIPT><STYLE>h1 {}</STYLE>"
        "<TITLE>\n Uno &amp dos \n</TITLE><H2>Dos</H2><p>texto <!-- nota --> final</p>"
        "<A HREF='http://a.com/ok'>ok</A>"
    )
    assert page["title"] == "\n Uno & dos \n"
    assert [(h["level"], h["text"]) for h in page["headings"]] == [(2, "Dos")]
    assert page["links"] == ["http://a.com/ok"]
    assert page["content"] == "texto final ok"


def test_meta_without_name_or_content_is_ignored(spark):
    html = ('<meta http-equiv="keywords" content="x"><meta name="author"><meta name="Author" content=" a ">'
            '<meta name="lang" content="es"><meta name="LANG" content="">')
    row = extract.page_meta(_parsed(spark, html)).first()
    assert row.keywords is None and row.author == " a " and row.lang == "es"


def test_references_in_attributes_follow_browsers():
    page = '<a href="http://x.test/?a=1&copy=2&section=3&amp;b=4&ampc=5&#x41;&eacute;&amp;=&lt">x</a><meta name=author content="A&amp;B &copy 1">'
    parsed = parse_page(page)
    assert parsed["links"] == ["http://x.test/?a=1&copy=2&section=3&b=4&ampc=5Aé&=<"]
    assert parsed["metas"] == [{"name": "author", "content": "A&B © 1"}]


def test_long_pages_take_time_in_proportion_to_their_length():
    for element in ("<li><b>x</b>", "<div><p>x</i>", "<div>"):
        page = element * 200_000
        start = time.process_time()
        assert parse_page(page + "</div>" * (200_000 if element == "<div>" else 0)) is not None
        # Seconds here, against hours when each end tag searches all open elements.
        assert time.process_time() - start < 30


def test_pages_are_handed_back_a_few_at_a_time():
    # Made-up pages for the test.
    pages = [f"<title>{i}</title>" for i in range(1000)] + [None]
    batches = list(html.parse_batches(iter([pa.array(pages), pa.array([], pa.string())])))
    assert max(map(len, batches)) <= html.PAGES_AT_A_TIME
    assert [page and page["title"] for batch in batches for page in batch.to_pylist()] == [*map(str, range(1000)), None]
