"""Live fetching with a stub opener: no network and no port is used."""

import http.client
import threading
import time
import urllib.error

from pyspark.sql import functions as F

from telarana.operators.captures import classify
from telarana.plans import crawl as crawls
from telarana.plans.state import CrawlStore
from telarana.session import fresh_dir
from telarana.sources.http import Response, fetch_urls, live_fetcher

# Made-up sites and pages for the test; the stub answers by URL.
PAGES = {
    "http://a.test/": Response(200, "utf-8", b"<title>A</title><body><p>home</p><a href='http://a.test/x'>x</a></body>"),
    "http://a.test/x": Response(200, None, b"<title>X</title><body>x</body>"),
    "http://a.test/latin": Response(200, "iso-8859-1", "<title>café</title>".encode("latin-1")),
}


def stub_opener(url, timeout):
    if url in PAGES:
        return PAGES[url]
    if url.endswith("/missing"):
        raise urllib.error.HTTPError(url, 404, "Not Found", {}, None)
    if url.endswith("/slow"):
        raise TimeoutError("The read operation timed out")
    if url.startswith("http://down."):
        raise urllib.error.URLError("Name or service not known")
    if " " in url:
        raise http.client.InvalidURL("URL can't contain control characters")
    if url.endswith("/ñ"):
        raise UnicodeEncodeError("ascii", url, len(url) - 1, len(url), "ordinal not in range(128)")
    raise LookupError("unknown encoding: x-made-up")


URLS = [
    "http://a.test/",
    "http://a.test/x",
    "http://a.test/latin",
    "http://a.test/missing",
    "http://a.test/slow",
    "http://down.test/",
    "http://a.test/a b",
    "http://a.test/ñ",
    "http://a.test/other",
]


def test_every_outcome_is_a_row(spark):
    urls = spark.createDataFrame([(u, i % 3) for i, u in enumerate(URLS)], "url string, depth int")
    got = {r.url: r for r in fetch_urls(urls, opener=stub_opener, partitions=3, per_site=2).collect()}
    assert set(got) == set(URLS)
    assert got["http://a.test/"].status == 200 and got["http://a.test/"].body.startswith(b"<title>A")
    assert got["http://a.test/x"].depth == 1
    assert got["http://a.test/missing"].status == 404 and got["http://a.test/missing"].failure is None
    assert got["http://a.test/slow"].failure == "timeout"
    assert got["http://down.test/"].failure == "URLError"
    assert got["http://down.test/"].message == "Name or service not known"
    assert got["http://a.test/a b"].failure == "InvalidURL"
    assert got["http://a.test/ñ"].failure == "UnicodeEncodeError"
    assert got["http://a.test/other"].failure == "LookupError"
    assert all(r.fetchedAt is not None for r in got.values())


def test_classified_live_responses(spark):
    urls = spark.createDataFrame([(u,) for u in URLS], "url string")
    outcome = {r.url: (r.outcome, r.errorType) for r in classify(fetch_urls(urls, opener=stub_opener)).collect()}
    assert outcome["http://a.test/"] == ("success", None)
    assert outcome["http://a.test/latin"] == ("success", None)
    assert outcome["http://a.test/missing"] == ("error", "HTTPError")
    assert outcome["http://a.test/slow"] == ("timeout", None)
    assert outcome["http://down.test/"] == ("error", "URLError")


def test_urllib_opener_refuses_other_schemes(spark):
    urls = spark.createDataFrame([("ftp://a.test/file",), ("mailto:x@a.test",)], "url string")
    rows = fetch_urls(urls).collect()
    assert {r.failure for r in rows} == {"InvalidURL"}


def test_live_round_routes_outcomes(spark):
    store = CrawlStore(spark, fresh_dir(spark, "test_live_round"))
    seeds = spark.createDataFrame([(u,) for u in URLS if u != "http://a.test/x"], "value string")
    crawls.initialize_crawl(spark, seeds, store.root)
    run = crawls.crawl(store, live_fetcher(opener=stub_opener), crawls.CrawlSettings(mode="normal"))
    frontier, visited, errors = store.state()
    visited_urls = {r.url for r in visited.select("url").collect()}
    error_types = {r.url: r.errorType for r in errors.collect()}
    pending = {r.url: r.depth for r in frontier.join(visited, "url", "left_anti").join(errors, "url", "left_anti").collect()}
    assert visited_urls == {"http://a.test/", "http://a.test/latin"}
    assert error_types["http://a.test/missing"] == "HTTPError"
    assert error_types["http://a.test/other"] == "LookupError"
    # A read timeout leaves the URL queued; the new link is queued one level deeper.
    assert pending == {"http://a.test/slow": 0, "http://a.test/x": 1}
    titles = {r.url: r.title for r in visited.select("url", F.col("title")).collect()}
    assert titles["http://a.test/latin"] == "café"
    assert run.levels[0]["counts"]["timed_out"] == 1


_IN_FLIGHT: dict = {}
_LOCK = threading.Lock()


def overlap_detecting_opener(url, timeout):
    """Answers 200 after a short wait, or 599 if another request to the same
    made-up site is in flight in this worker."""
    site = url.split("/")[2]
    with _LOCK:
        busy = _IN_FLIGHT.get(site, 0) > 0
        _IN_FLIGHT[site] = _IN_FLIGHT.get(site, 0) + 1
    try:
        time.sleep(0.02)
        return Response(599 if busy else 200, None, b"")
    finally:
        with _LOCK:
            _IN_FLIGHT[site] -= 1


def test_threads_never_overlap_requests_to_one_site(spark):
    # Made-up sites: six sites with ten pages each.
    urls = spark.createDataFrame([(f"http://s{i}.test/p{j}",) for i in range(6) for j in range(10)], "url string")
    rows = fetch_urls(urls, opener=overlap_detecting_opener, partitions=2, per_site=1, threads=6, batch_rows=60).collect()
    assert len(rows) == 60
    assert {r.status for r in rows} == {200}


def test_threads_do_not_change_results(spark):
    urls = spark.createDataFrame([(u,) for u in URLS], "url string")
    cols = ["url", "status", "charset", "body", "failure", "message"]
    one = sorted(tuple(r) for r in fetch_urls(urls, opener=stub_opener, threads=1).select(*cols).collect())
    many = sorted(tuple(r) for r in fetch_urls(urls, opener=stub_opener, threads=5, batch_rows=4).select(*cols).collect())
    assert one == many


def big_page_opener(url, timeout):
    body = b"<p>" + b"x" * (6 * 1024 * 1024) + b"</p>"
    return Response(200, None, body)


def test_bodies_are_whole_by_default(spark):
    urls = spark.createDataFrame([("http://big.test/",)], "url string")
    row = fetch_urls(urls, opener=big_page_opener).first()
    assert len(row.body) == 6 * 1024 * 1024 + 7
