"""Link-graph reports and page records over whole tables against plain Python."""

from collections import defaultdict

import pytest

from telarana.functions.html import parse_page
from telarana.plans import jobs
from telarana.sources.tables import read_table
from tests.test_crawl_tables import URI, origin, outcome


def is_root(url):
    import re

    return re.fullmatch(r"/?(;[^/]*)?", URI.match(url).group(3), re.S) is not None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pages(spark, folder):
    """url -> (fetchedAt, parsed page) for every URL whose newest capture succeeded."""
    newest = {}
    for c in read_table(spark, folder, "capture_log").collect():
        if c.url not in newest or c.fetchedAt > newest[c.url].fetchedAt:
            newest[c.url] = c
    out = {}
    for url, c in newest.items():
        kind, _, text = outcome(c)
        if kind == "success":
            out[url] = (c.fetchedAt, parse_page(text))
    return out


def test_extract_capture_pages(spark, folder, pages):
    got = {r.url: r for r in jobs.extract_capture_pages(spark, folder).collect()}
    assert set(got) == set(pages)
    for url, (at, page) in pages.items():
        row = got[url]
        assert row.baseDomain == is_root(url)
        assert row.title == page["title"] and row.content == page["content"] and row.lastVisited == at
        for level in range(1, 7):
            texts = [h["text"] for h in page["headings"] if h["level"] == level]
            assert getattr(row.headers, f"h{level}") == (texts or None)
        for name in ("description", "author", "lang", "locality", "organization"):
            values = [m["content"] for m in page["metas"] if m["name"].lower() == name and m["content"]]
            assert getattr(row.meta, name) == (values[-1] if values else None)


def test_known_and_new_origin_links(spark, folder, pages):
    known = {origin(r.url) for r in read_table(spark, folder, "visited_pages").select("url").collect()}
    rows = [(url, i + 1, link) for url, (_, page) in pages.items() for i, link in enumerate(page["links"])]
    want_known = sorted(r for r in rows if origin(r[2]) in known)
    want_new = sorted({(r[2], origin(r[2])) for r in rows if origin(r[2]) not in known})
    assert sorted(tuple(r) for r in jobs.known_origin_links(spark, folder).collect()) == want_known
    assert sorted(tuple(r) for r in jobs.new_origin_links(spark, folder).collect()) == want_new


def test_link_graph_reports(spark, folder, pages):
    inlinks, links, graph_links, graph_pages = defaultdict(set), defaultdict(int), defaultdict(int), defaultdict(set)
    for url, (_, page) in pages.items():
        for link in page["links"]:
            inlinks[link].add(url)
            links[link] += 1
            key = (origin(url), origin(link))
            graph_links[key] += 1
            graph_pages[key].add(url)
    want_inlinks = sorted((u, len(s), links[u]) for u, s in inlinks.items())
    assert sorted(tuple(r) for r in jobs.url_inlinks(spark, folder).collect()) == want_inlinks
    want_graph = sorted((s, d, n, len(graph_pages[(s, d)])) for (s, d), n in graph_links.items())
    assert sorted(tuple(r) for r in jobs.origin_link_graph(spark, folder).collect()) == want_graph
    by_origin = defaultdict(list)
    for u, s in inlinks.items():
        by_origin[origin(u)].append((-len(s), u))
    want_top = sorted(
        (o, rank + 1, u, -neg) for o, items in by_origin.items() for rank, (neg, u) in enumerate(sorted(items)[:10])
    )
    assert sorted(tuple(r) for r in jobs.top_linked_urls(spark, folder).collect()) == want_top
