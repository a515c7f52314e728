"""Reports without SQL, checked against brute-force Python over collected rows."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from telarana import schemas
from telarana.functions.html import parse_page
from telarana.operators import captures as cap
from telarana.plans import jobs
from telarana.session import fresh_dir
from telarana.sources.tables import read_table

URI = re.compile(r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)")


def origin(url: str) -> str:
    m = URI.match(url)
    return (m.group(1) or "").lower() + "://" + (m.group(2) or "")


def page_links_by_url(spark, folder) -> dict[str, list[str]]:
    """Every absolute link of the newest successful capture of each URL."""
    pages = cap.successful_pages(read_table(spark, folder, "capture_log")).collect()
    return {r.url: parse_page(r.text)["links"] for r in pages}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_broken_links_brute_force(spark, folder):
    errors = {r.url: (r.errorType, r.message) for r in read_table(spark, folder, "crawl_errors").collect()}
    want = sorted(
        (page, i + 1, link, *errors[link])
        for page, links in page_links_by_url(spark, folder).items()
        for i, link in enumerate(links)
        if link in errors
    )
    got = sorted(tuple(r) for r in jobs.broken_links(spark, folder).collect())
    assert got == want


def test_orphan_pages_brute_force(spark, folder):
    linked = {link for page, links in page_links_by_url(spark, folder).items() for link in links if link != page}
    visited = read_table(spark, folder, "visited_pages").collect()
    want = sorted((r.url, origin(r.url), r.baseDomain) for r in visited if r.url not in linked)
    got = sorted(tuple(r) for r in jobs.orphan_pages(spark, folder).collect())
    assert got == want


def test_approx_distinct_links_within_ten_percent(spark, folder):
    classified = cap.classify(read_table(spark, folder, "capture_log")).where("outcome = 'success'").collect()
    exact = defaultdict(set)
    for r in classified:
        exact[origin(r.url)].update(parse_page(r.text)["links"])
    got = {r.origin: r.links for r in jobs.approx_distinct_links_per_origin(spark, folder).collect()}
    want = {o: len(s) for o, s in exact.items() if s}
    assert set(got) == set(want)
    for o, n in want.items():
        assert abs(got[o] - n) <= 0.1 * n, (o, got[o], n)


def test_body_size_quantiles_rank_bounds(spark, folder):
    sizes = defaultdict(list)
    for r in read_table(spark, folder, "capture_log").select("url", "body").collect():
        if r.body is not None:
            sizes[origin(r.url)].append(len(r.body))
    got = {r.origin: r for r in jobs.approx_body_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for o, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[o].n == n
        slack = max(1.0, 0.01 * n)
        for q, value in ((0.5, got[o].p50), (0.9, got[o].p90), (0.99, got[o].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (o, q, value)
            assert min(abs(rank - target) for rank in ranks) <= slack, (o, q, value, target)


def test_seed_reachability_breadth_first(spark, folder):
    seeds = {line.value.strip() for line in read_table(spark, folder, "seed_list").collect()} - {""}
    links = page_links_by_url(spark, folder)
    hops = {s: 0 for s in seeds}
    level = set(seeds)
    for h in range(3):
        nxt = set()
        for page in level:
            for link in links.get(page, []):
                if origin(link) == origin(page) and link not in hops:
                    nxt.add(link)
        for u in nxt:
            hops[u] = h + 1
        level = nxt
    want = sorted((u, h, u in links) for u, h in hops.items())
    got = sorted(tuple(r) for r in jobs.seed_reachability(spark, folder).collect())
    assert got == want


def test_captures_are_checked_once_for_the_problems_and_the_quarantine(spark, monkeypatch):
    day = dt.datetime(2026, 3, 1)
    # Made-up captures: broken ones with and without a body, and clean ones, some of them several times.
    broken = {
        ("http://a.test/", None, None, b"x", None, None, day): ("no_outcome", 2),
        (None, 200, None, None, "timeout", None, None): ("two_outcomes", 1),
        ("http://b.test/", None, None, b"", "URLError", "refused", day): ("body_without_response", 3),
    }
    clean = {("http://a.test/", 200, None, b"x", None, None, day): 3, ("http://a.test/", 200, None, b"y", None, None, day): 1, (None, 404, "utf-8", None, None, None, None): 2}
    root = fresh_dir(spark, "test_validated")
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, name: f"{root}/{name}")
    rows = [row for row, (_, n) in broken.items() for _ in range(n)] + [row for row, n in clean.items() for _ in range(n)]
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(f"{root}/capture_log.parquet")
    found = jobs.validate_capture_log(spark, root)

    plain = lambda row: tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)
    stored = lambda name, *columns: Counter(map(plain, spark.read.parquet(f"{root}/validate_capture_log/{name}").select(*columns).collect()))
    want = Counter({(row[0], row[-1], problem): n for row, (problem, n) in broken.items()})
    want.update({("http://a.test/", day, "duplicate_row"): 2, (None, None, "duplicate_row"): 1})
    assert Counter(map(tuple, found.collect())) == want
    assert stored("quarantine", *schemas.RESPONSES.names, "problem") == {(*row, problem): n for row, (problem, n) in broken.items()}
    assert stored("clean", *schemas.RESPONSES.names) == dict.fromkeys(clean, 1)
    assert not any("capture_log.parquet" in file for file in found.inputFiles())

    empty = f"{root}/empty"
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{empty}/capture_log.parquet")
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, name: f"{empty}/{name}")
    assert jobs.validate_capture_log(spark, empty).collect() == []
