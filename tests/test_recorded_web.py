"""Live crawls and page refreshes over recorded web addresses, against plain Python. All pages are made up."""

import datetime as dt
import urllib.error
from collections import defaultdict
from email.message import Message
from urllib.parse import urljoin

from telarana import schemas
from telarana.plans import jobs
from telarana.plans.refresh import refresh_pages
from telarana.sources.http import Response, live_fetcher
from telarana.sources.tables import read_table
from telarana.sources.web import RecordedWeb, answer_recorded

CHAIN = [(f"http://long.test/{i}", None, 302, f"/{i + 1}", None, None, 1, b"") for i in range(12)] + [("http://long.test/12", None, 200, None, None, None, 1, b"end")]
WEB = [
    ("http://a.test/", None, 200, None, 'text/html; Charset="ISO-8859-1"', "Sun, 01 Mar 2026 08:00:00 GMT", 5, "é".encode("latin-1")),
    ("http://a.test/moved", None, 301, "http://a.test/#top", None, None, 9, b""),
    ("http://a.test/circle", None, 302, "/circle2", None, None, 9, b""),
    ("http://a.test/circle2", None, 301, "/circle", None, None, 9, b""),
    ("http://a.test/slow", None, 200, None, None, None, 3001, b"x"),
    ("http://a.test/to-slow", None, 307, "/slow", None, None, 1, b""),
    ("http://down.test/", "refused", None, None, None, None, None, None),
    ("http://a.test/lost", None, 302, None, None, None, 1, b""),
    *CHAIN,
]


def test_redirects_waits_and_headers(spark):
    web = spark.createDataFrame(WEB, schemas.WEB_RESPONSES)
    urls = [row[0] for row in WEB] + ["http://none.test/", "http://a.test/moved#x"]
    found = {row.url: row for row in answer_recorded(spark.createDataFrame([(url,) for url in urls], "url string"), web).collect()}
    assert len(found) == len(urls)
    page = found["http://a.test/moved"]
    assert (page.status, page.charset, bytes(page.body).decode("latin-1"), page.finalUrl, page.lastModified) == (200, "iso-8859-1", "é", "http://a.test/", "Sun, 01 Mar 2026 08:00:00 GMT")
    assert found["http://a.test/moved#x"].status == 200
    assert found["http://a.test/circle"].status in (301, 302) and found["http://a.test/lost"].status == 302
    assert [found[f"http://a.test/{name}"].failure for name in ("slow", "to-slow")] == ["timeout", "timeout"]
    assert [(found[url].failure, found[url].message) for url in ("http://down.test/", "http://none.test/")] == [("URLError", "refused"), ("URLError", "address not recorded")]
    # Ten redirects are followed, and eleven are an error.
    assert found["http://long.test/2"].status == 200 and found["http://long.test/1"].status == 302


def opener_for(web):
    """A live opener that answers from a dictionary in the task."""

    def ask(url, timeout):
        wait = 0
        for _ in range(11):
            row = web.get(url.split("#")[0])
            if row is None or row.no_connection:
                raise urllib.error.URLError("no connection")
            wait = max(wait, row.stall_ms)
            if wait > timeout * 1000:
                raise TimeoutError
            if row.status not in (301, 302, 303, 307, 308) or not row.location:
                break
            url = urljoin(url, row.location)
            if url.count("/") == 2:
                url += "/"
        headers = Message()
        headers["Content-Type"] = row.content_type or ""
        return Response(row.status, headers.get_content_charset(), bytes(row.body))

    return ask


def test_live_and_recorded_crawls_request_the_same_urls(spark, sf001):
    rows = {row.url: row for row in read_table(spark, sf001, "web_responses").collect()}
    recorded = {tuple(row) for row in jobs.crawl_live_in_depth(spark, sf001).collect()}
    live = {tuple(row) for row in jobs.crawl_live_in_depth(spark, sf001, fetch=live_fetcher(opener=opener_for(rows))).collect()}
    assert recorded == live and len({row[0] for row in recorded}) == len(recorded)
    assert {"success", "error"} <= {outcome for _, _, outcome in recorded}


def test_queues_stop_at_the_budget_and_replace_timeouts(spark):
    web = [(f"http://{site}.test/{i:02}", None, 200, None, None, None, 9000 if i % 3 == 0 else 1, b"x") for site in "ab" for i in range(30)]
    table = spark.createDataFrame(web, schemas.WEB_RESPONSES)
    selection = spark.createDataFrame([(row[0], 1, row[0][:13], 5 if "a.test" in row[0] else 40) for row in web], "url string, depth int, origin string, left int")
    for fetch in (RecordedWeb(table), live_fetcher(opener=opener_for({row.url: row for row in table.collect()}), timeout=3.0)):
        asked = defaultdict(list)
        for row in fetch.in_turn(selection).collect():
            asked[row.url[:13]].append(row.url[-2:])
        # Pages 0, 3 and 6 time out, so eight requests give five answers.
        assert sorted(asked["http://a.test"]) == [f"{i:02}" for i in range(8)]
        assert len(asked["http://b.test"]) == 30


def test_only_changed_pages_are_replaced(spark, tmp_path):
    visit = dt.datetime(2026, 3, 1, 8)
    page = lambda url: (url, True, "old", (["k"], None, None, None, None, None), "text", (None,) * 6, visit)
    answer = lambda url, modified, failure=None: (url, None if failure else 200, None, b"<title>new</title>now", failure, None, visit + dt.timedelta(days=9), modified)
    cases = {
        "http://same.test/": ("Sun, 01 Mar 2026 08:00:00 GMT", "unmodified"),
        "http://later.test/": ("Sun, 01 Mar 2026 08:00:01 GMT", "refreshed"),
        "http://undated.test/": (None, "refreshed"),
        "http://odd.test/": ("yesterday", "refreshed"),
        "http://slow.test/": (None, "kept"),
    }
    visited = spark.createDataFrame([page(url) for url in [*cases, "http://unasked.test/"]], schemas.VISITED)
    answers = [answer(url, modified, "timeout" if "slow" in url else None) for url, (modified, _) in cases.items()]
    schema = "url string, status int, charset string, body binary, failure string, message string, fetchedAt timestamp, lastModified string"
    refreshed = refresh_pages(visited, spark.createDataFrame(answers, schema), str(tmp_path / "pages"))
    rows = {row.url: row for row in refreshed.collect()}
    assert {url: row.result for url, row in rows.items()} == {url: result for url, (_, result) in cases.items()} | {"http://unasked.test/": "kept"}
    old = {row.url: tuple(row) for row in visited.collect()}
    for url, row in rows.items():
        if row.result == "refreshed":
            assert (row.title, row.content, row.lastVisited) == ("new", "now", visit + dt.timedelta(days=9))
        else:
            assert tuple(row)[:-1] == old[url]
