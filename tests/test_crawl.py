"""Crawl rounds against a small hand-built site graph.

The expected states come from a plain-Python breadth-first crawl over the same
captures; restart and replay must not change the final state.
"""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from telarana import schemas
from telarana.functions.html import parse_page
from telarana.plans import crawl as crawls
from telarana.plans.state import CrawlStore

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
HOT = "http://hot.example"


def _page(links, title="t"):
    anchors = "".join(f'<a href="{u}">x</a>' for u in links)
    return f"<html><head><title>{title}</title></head><body><p>texto</p>{anchors}</body></html>".encode()


def _site():
    """(frontier rows, captures) of a small invented web."""
    captures = []
    i = 0

    def cap(url, status=200, body=b"", failure=None, message=None, charset=None, minutes=0):
        nonlocal i
        i += 1
        captures.append((url, status, charset, bytearray(body) if body is not None else None, failure, message,
                         T0 + dt.timedelta(minutes=minutes, seconds=i)))

    hot_pages = [f"{HOT}/p{k}" for k in range(6)]
    cap(f"{HOT}/", body=_page(hot_pages + ["http://b.example/", "http://c.example/x"]))
    for k, u in enumerate(hot_pages):
        cap(u, body=_page([f"{HOT}/deep{k}"]))
    cap(f"{HOT}/p5", status=None, body=None, failure="timeout", message="timed out", minutes=5)
    cap("http://b.example/", body=_page(["http://b.example/b1", "http://b.example/b2"]))
    cap("http://b.example/b1", status=500, body=b"oops")
    cap("http://b.example/b2", body=b"<p>bad \xff byte</p>", charset="utf-8")
    cap("http://c.example/x", status=None, body=None, failure="URLError", message="no host")
    # An older capture that must lose against the newer one.
    cap("http://b.example/b1", body=_page([]), minutes=-30)
    frontier = [(f"{HOT}/", 0, True), ("http://b.example/", 0, True), ("http://c.example/x", 0, False), ("http://d.example/", 0, True)]
    return frontier, captures


def _outcome(rows):
    if not rows:
        return "error", "HTTPError", None
    url, status, charset, body, failure, message, at = max(rows, key=lambda r: r[6])
    if failure == "timeout":
        return "timeout", None, None
    if failure:
        return "error", failure, None
    if status is not None and not 200 <= status < 300:
        return "error", "HTTPError", None
    try:
        text = bytes(body or b"").decode(charset or "utf-8")
    except UnicodeDecodeError:
        return "error", "UnicodeDecodeError", None
    return "success", None, text


def _origin(u):
    return u.split("/", 3)[0] + "//" + u.split("/", 3)[2]


def brute_force(frontier_rows, captures, limit, max_depth, budget, all_links, recursive):
    frontier = {u: d for u, d, _ in frontier_rows}
    visited, errors = set(), {}
    by_url = {}
    for c in captures:
        by_url.setdefault(c[0], []).append(c)
    pending = sorted(((d, u) for u, d in frontier.items()))
    level = [(u, d) for d, u in pending][: limit if limit is not None else None]
    used = Counter()
    while level:
        known = set(frontier) | visited | set(errors)
        decided = {u: _outcome(by_url.get(u, [])) for u, _ in level}
        allowed = set()
        if recursive and budget is not None:
            per = {}
            for u, d in level:
                if decided[u][0] != "timeout":
                    per.setdefault(_origin(u), []).append((d, u))
            for o, items in per.items():
                for d, u in sorted(items)[: max(budget - used[o], 0)]:
                    allowed.add(u)
        else:
            allowed = {u for u, _ in level}
        new = {}
        for u, d in level:
            kind, etype, text = decided[u]
            if kind == "timeout" or u not in allowed:
                continue
            used[_origin(u)] += 1
            if kind == "error":
                errors[u] = etype
                continue
            visited.add(u)
            if d + 1 <= max_depth:
                for link in parse_page(text)["links"]:
                    if (all_links or _origin(link) == _origin(u)) and link not in known:
                        new[link] = min(new.get(link, d + 1), d + 1)
        frontier.update(new)
        level = sorted(new.items(), key=lambda kv: (kv[1], kv[0])) if recursive else []
    out = {}
    for u, d in frontier.items():
        out[u] = ("frontier", d, None)
    for u in visited:
        out[u] = ("visited", None, None)
    for u, e in errors.items():
        out[u] = ("errors", None, e)
    return out


def _run(spark, settings, root=None, fetch=None):
    frontier_rows, captures = _site()
    frontier = spark.createDataFrame(frontier_rows, schemas.FRONTIER)
    capture_df = spark.createDataFrame(captures, schemas.RESPONSES)
    root = root or tempfile.mkdtemp(prefix="crawl-test-")
    store = CrawlStore(spark, root, base={"frontier": frontier})
    run = crawls.crawl(store, fetch or crawls.recorded_fetcher(capture_df), settings, visited_at=T0)
    return store, run, frontier_rows, captures


def _as_dict(df):
    return {r.url: (r.state, r.depth, r.errorType) for r in df.collect()}


CASES = [
    crawls.CrawlSettings(mode="normal", limit=1016, max_depth=1, budget=None, all_links=False, recursive=False),
    crawls.CrawlSettings(mode="normal", limit=1016, max_depth=1, budget=None, all_links=True, recursive=True),
    crawls.CrawlSettings(mode="normal", limit=1016, max_depth=3, budget=3, all_links=True, recursive=True),
    crawls.CrawlSettings(mode="normal", limit=2, max_depth=2, budget=None, all_links=False, recursive=True),
]


@pytest.mark.parametrize("settings", CASES, ids=lambda s: f"{s.limit}-{s.max_depth}-{s.budget}-{s.all_links}-{s.recursive}")
def test_crawl_matches_brute_force(spark, settings):
    store, run, frontier_rows, captures = _run(spark, settings)
    expected = brute_force(frontier_rows, captures, settings.limit, settings.max_depth, settings.budget, settings.all_links, settings.recursive)
    assert _as_dict(run.output()) == expected


def test_restart_after_failure_gives_same_state(spark):
    settings = CASES[2]
    _, full, _, _ = _run(spark, settings)
    root = tempfile.mkdtemp(prefix="crawl-restart-")
    _, captures = _site()
    capture_df = spark.createDataFrame(captures, schemas.RESPONSES)
    good = crawls.recorded_fetcher(capture_df)
    calls = {"n": 0}

    def flaky(selection):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated executor loss")
        return good(selection)

    with pytest.raises(RuntimeError):
        _run(spark, settings, root=root, fetch=flaky)
    store, resumed, _, _ = _run(spark, settings, root=root, fetch=good)
    assert resumed.levels and resumed.levels[0]["level"] == 1
    assert _as_dict(resumed.output()) == _as_dict(full.output())


def test_replaying_a_level_changes_nothing(spark):
    settings = CASES[0]
    store, run, _, captures = _run(spark, settings)
    before = _as_dict(run.output())
    capture_df = spark.createDataFrame(captures, schemas.RESPONSES)
    selection = crawls._select(store, 0, crawls.resolve_settings(settings))
    crawls.run_level(store, 0, selection, crawls.recorded_fetcher(capture_df), settings, T0, 0, 0)
    assert _as_dict(run.output()) == before
    visited = store.read("visited")
    assert visited.count() == visited.select("url").distinct().count()


def test_selection_is_stored_before_it_is_fetched(spark):
    _, captures = _site()
    answer = crawls.recorded_fetcher(spark.createDataFrame(captures, schemas.RESPONSES))
    read = []

    def fetch(selection):
        read.extend(selection.inputFiles())
        return answer(selection)

    _run(spark, CASES[0], fetch=fetch)
    assert read and all("/_selection/batch=0/" in name for name in read)


def test_stats_totals_equal_sum_over_origins(spark):
    store, run, _, _ = _run(spark, CASES[0])
    rows = crawls.crawl_stats(store, run).collect()
    total = [r for r in rows if r.origin is None][0]
    for col in ("visited", "failed", "timed_out", "queued"):
        assert getattr(total, col) == sum(getattr(r, col) for r in rows if r.origin is not None)
    assert total.visited > 0 and total.failed > 0


def test_seed_frontier_strips_and_dedupes(spark):
    # Made-up seed file lines for the test.
    lines = spark.createDataFrame([(" http://a.com/\r",), ("http://a.com/",), ("",), ("\t",), ("# note",), ("HTTP://A.com",)], "value string")
    got = {(r.url, r.depth, r.baseDomain) for r in crawls.seed_frontier(lines).collect()}
    # "# note" has neither scheme nor authority and an empty path, so it counts as a root.
    assert got == {("http://a.com/", 0, True), ("# note", 0, True), ("HTTP://A.com", 0, True)}


def test_invalid_mode_is_rejected_before_any_write():
    with pytest.raises(ValueError):
        crawls.resolve_settings(crawls.CrawlSettings(mode="sideways"))


def test_explore_preset_forces_all_links(spark):
    s = crawls.resolve_settings(crawls.CrawlSettings(mode="explore", recursive=True, all_links=False))
    assert s.all_links and not s.recursive
    s = crawls.resolve_settings(crawls.CrawlSettings(mode="in-depth", recursive=False, all_links=True))
    assert s.recursive and not s.all_links


def test_round_and_recursive_reject_the_other_presets(spark):
    store = CrawlStore(spark, tempfile.mkdtemp(prefix="crawl-test-"))
    with pytest.raises(ValueError):
        crawls.crawl_round(store, lambda selection: selection, mode="in-depth")
    with pytest.raises(ValueError):
        crawls.crawl_recursive(store, lambda selection: selection, mode="explore")
    assert store.committed() == []
