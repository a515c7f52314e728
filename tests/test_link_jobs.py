"""Jobs that store new links and pages, against plain Python with its own HTML parser."""

from html.parser import HTMLParser

import pytest

from telarana.plans import jobs
from telarana.sources.tables import read_table
from tests.test_crawl_tables import as_dict, origin, outcome, python_crawl
from tests.test_link_reports import is_root

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Links(HTMLParser):
    """Absolute links outside headings, in document order."""

    def __init__(self, text):
        super().__init__()
        self.found, self.heading = [], None
        self.feed(text)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in HEADINGS:
            self.heading = tag
        href = dict(reversed(attrs)).get("href") or ""
        if tag == "a" and self.heading is None and href.startswith(("http://", "https://")):
            self.found.append(href)

    def handle_endtag(self, tag):
        if tag in HEADINGS:
            self.heading = None


@pytest.fixture(scope="module")
def pages(spark, sf001):
    """url -> (fetchedAt, links) of every URL whose newest capture succeeded."""
    newest = {}
    for c in read_table(spark, sf001, "capture_log").collect():
        if c.url not in newest or c.fetchedAt > newest[c.url].fetchedAt:
            newest[c.url] = c
    read = {url: (c.fetchedAt, outcome(c)) for url, c in newest.items()}
    return {url: (at, Links(text).found) for url, (at, (kind, _, text)) in read.items() if kind == "success"}


@pytest.fixture(scope="module")
def state(spark, sf001):
    return {name: {r.url: r for r in read_table(spark, sf001, name).collect()} for name in ("crawl_frontier", "visited_pages", "crawl_errors")}


@pytest.fixture(scope="module")
def new_rows(pages, state):
    """url -> depth of links that no table holds, from pages at depth 0 to their own site."""
    queued = state["crawl_frontier"]
    parents = [url for url in pages if url not in queued or queued[url].depth <= 0]
    links = {link for url in parents for link in pages[url][1] if origin(link) == origin(url)}
    return {(link, 1, is_root(link)) for link in links if not any(link in table for table in state.values())}


def test_unseen_links(spark, sf001, pages, state):
    want = {link for _, links in pages.values() for link in links if not any(link in table for table in state.values())}
    got = [r.url for r in jobs.unseen_links(spark, sf001).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_link_rows(spark, sf001, new_rows):
    got = [(r.url, r.depth, r.baseDomain) for r in jobs.link_rows(spark, sf001).collect()]
    assert len(got) == len(new_rows) > 0 and set(got) == new_rows


def test_enqueue_links(spark, sf001, state, new_rows):
    got = [tuple(r) for r in jobs.enqueue_links(spark, sf001).select("url", "depth", "baseDomain", "source").collect()]
    stored = {(r.url, r.depth, r.baseDomain, "stored") for r in state["crawl_frontier"].values()}
    assert len(got) == len(stored) + len(new_rows)
    assert set(got) == stored | {(*row, "new") for row in new_rows}


def test_append_page_records(spark, sf001, pages, state):
    visited = state["visited_pages"]
    got = [(r.url, r.lastVisited, r.source) for r in jobs.append_page_records(spark, sf001).collect()]
    want = {(url, r.lastVisited, "stored") for url, r in visited.items()}
    want |= {(url, at, "new") for url, (at, _) in pages.items() if url not in visited}
    assert len(got) == len(want) and set(got) == want


def test_crawl_command_runs_the_chosen_crawl(spark, sf001, tmp_path):
    assert as_dict(jobs.crawl_command(spark, sf001, state_dir=str(tmp_path))) == python_crawl(spark, sf001, "normal")
    stats = spark.read.parquet(f"{tmp_path}/_stats/crawl_command").where("origin IS NULL").first()
    assert stats.visited > 0 and stats.failed > 0
    explored = jobs.crawl_command(spark, sf001, mode="explore", recursive=True)
    assert as_dict(explored) == python_crawl(spark, sf001, "explore")
    with pytest.raises(ValueError):
        jobs.crawl_command(spark, sf001, mode="sideways", state_dir=f"{tmp_path}/none")
    assert not (tmp_path / "none").exists()
