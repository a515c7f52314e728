"""Crawl jobs over whole crawl tables against a plain-Python crawl.

The Python crawl starts from the stored frontier, visited and error tables,
answers each selected URL with its newest capture (none is an HTTP 404),
decodes bodies with Python's codecs, and follows links level by level.
"""

import re
from collections import Counter

import pytest

from telarana.functions.html import parse_page
from telarana.plans import jobs
from telarana.sources.tables import read_table

URI = re.compile(r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)")
CODECS = {"utf-8": "utf-8", "utf8": "utf-8", "iso-8859-1": "latin-1", "latin1": "latin-1", "latin-1": "latin-1",
          "windows-1252": "cp1252", "cp1252": "cp1252"}


def origin(url):
    m = URI.match(url)
    return (m.group(1) or "").lower() + "://" + (m.group(2) or "")


def outcome(capture):
    """(kind, errorType, text) of one capture, or of no capture (a 404)."""
    if capture is None:
        return "error", "HTTPError", None
    if capture.failure == "timeout":
        return "timeout", None, None
    if capture.failure is not None:
        return "error", capture.failure, None
    if capture.status is not None and not 200 <= capture.status < 300:
        return "error", "HTTPError", None
    codec = "utf-8" if capture.charset is None else CODECS.get(capture.charset.strip().lower())
    if codec is None:
        return "error", "LookupError", None
    try:
        text = bytes(capture.body or b"").decode(codec)
    except UnicodeDecodeError:
        return "error", "UnicodeDecodeError", None
    return "success", None, text


def python_crawl(spark, folder, mode, limit=1016, max_depth=1, budget=200, all_links=False, recursive=False):
    frontier_rows = read_table(spark, folder, "crawl_frontier").collect()
    visited = {r.url for r in read_table(spark, folder, "visited_pages").select("url").collect()}
    errors = {r.url: r.errorType for r in read_table(spark, folder, "crawl_errors").select("url", "errorType").collect()}
    newest = {}
    for c in read_table(spark, folder, "capture_log").collect():
        if c.url not in newest or c.fetchedAt > newest[c.url].fetchedAt:
            newest[c.url] = c
    frontier = {r.url: r.depth for r in frontier_rows}
    root = {r.url: r.baseDomain for r in frontier_rows}
    pending = sorted((d, u) for u, d in frontier.items() if u not in visited and u not in errors)
    if mode == "explore":
        level, all_links, recursive = [(u, d) for d, u in pending if root[u]], True, False
    elif mode == "in-depth":
        known = {origin(u) for u in visited}
        level, all_links, recursive = [(u, d) for d, u in pending if not root[u] and origin(u) in known], False, True
    else:
        level = [(u, d) for d, u in pending][:limit]
    used = Counter()
    while level:
        seen = set(frontier) | visited | set(errors)
        decided = {u: outcome(newest.get(u)) for u, _ in level}
        allowed = {u for u, _ in level}
        if recursive and budget is not None:
            allowed = set()
            per = {}
            for u, d in level:
                if decided[u][0] != "timeout":
                    per.setdefault(origin(u), []).append((d, u))
            for o, items in per.items():
                allowed.update(u for _, u in sorted(items)[: max(budget - used[o], 0)])
        new = {}
        for u, d in level:
            kind, error_type, text = decided[u]
            if kind == "timeout" or u not in allowed:
                continue
            used[origin(u)] += 1
            if kind == "error":
                errors[u] = error_type
                continue
            visited.add(u)
            if d + 1 <= max_depth:
                for link in parse_page(text)["links"]:
                    if (all_links or origin(link) == origin(u)) and link not in seen:
                        new[link] = min(new.get(link, d + 1), d + 1)
        frontier.update(new)
        level = sorted(new.items(), key=lambda kv: (kv[1], kv[0])) if recursive else []
    out = {u: ("frontier", d, None) for u, d in frontier.items()}
    out.update({u: ("visited", None, None) for u in visited})
    out.update({u: ("errors", None, e) for u, e in errors.items()})
    return out


def as_dict(df):
    rows = df.collect()
    out = {r.url: (r.state, r.depth, r.errorType) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_round_normal(spark, folder):
    assert as_dict(jobs.crawl_round_normal(spark, folder)) == python_crawl(spark, folder, "normal")


def test_round_explore(spark, folder):
    assert as_dict(jobs.crawl_round_explore(spark, folder)) == python_crawl(spark, folder, "explore")


def test_recursive(spark, folder):
    assert as_dict(jobs.crawl_recursive(spark, folder)) == python_crawl(spark, folder, "normal", recursive=True)


def test_in_depth(spark, folder):
    assert as_dict(jobs.crawl_in_depth(spark, folder)) == python_crawl(spark, folder, "in-depth")


def test_recursive_with_a_small_budget(spark, folder):
    from telarana.plans import crawl as crawls

    settings = crawls.CrawlSettings(mode="normal", recursive=True, budget=3, max_depth=2, all_links=True)
    got = as_dict(jobs.run_crawl(spark, folder, settings, "test_small_budget").output())
    assert got == python_crawl(spark, folder, "normal", max_depth=2, budget=3, all_links=True, recursive=True)
