"""Page ranks against a plain solver, on made-up links and on the recorded pages."""

import random

import pytest

from telarana.operators import extract
from telarana.operators.captures import successful_pages
from telarana.operators.link_rank import page_links_between, page_rank
from telarana.plans import jobs
from telarana.sources.tables import read_table


def plain_ranks(pages, links):
    targets = {page: set() for page in pages}
    for src, dst in links:
        if src != dst and src in targets and dst in targets:
            targets[src].add(dst)
    ranks = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        lost = sum(ranks[page] for page in pages if not targets[page])
        new = dict.fromkeys(pages, (0.15 + 0.85 * lost) / len(pages))
        for page, out in targets.items():
            for dst in out:
                new[dst] += 0.85 * ranks[page] / len(out)
        ranks = new
    return ranks, {page: sum(page in out for out in targets.values()) for page in pages}


def check(rows, pages, links):
    ranks, inlinks = plain_ranks(pages, links)
    assert {row.url: row.inlinks for row in rows} == inlinks and len(rows) == len(pages)
    assert sum(row["rank"] for row in rows) == pytest.approx(1)
    assert all(row["rank"] == pytest.approx(ranks[row.url], rel=1e-3) for row in rows)


def test_ranks_match_a_plain_solver(spark, tmp_path):
    rng = random.Random(4)
    pages = [f"p{i}" for i in range(60)]
    # A circle, a page that a third of the others link to, links to itself and out of the set, and repeats.
    links = [(f"p{i}", f"p{(i + 1) % 10}") for i in range(10)] + [(f"p{i}", "p0") for i in range(20, 40)]
    links += [(rng.choice(pages), rng.choice([*pages, "elsewhere"])) for _ in range(60)] + [("p5", "p5"), ("elsewhere", "p1")]
    table = spark.createDataFrame([(page,) for page in pages], "url string")
    between = page_links_between(spark.createDataFrame(links * 2, "src string, dst string").join(table.toDF("src"), "src"), table)
    check(page_rank(table, between, str(tmp_path)).collect(), pages, links)
    check(page_rank(table, between.limit(0), str(tmp_path / "none")).collect(), pages, [])
    assert page_rank(table.limit(0), between.limit(0), str(tmp_path / "empty")).collect() == []


def test_ranks_of_recorded_pages(spark, sf001):
    parsed = extract.parse_pages(successful_pages(read_table(spark, sf001, "capture_log"))).select("url", "parsed.links").collect()
    links = [(row.url, link) for row in parsed for link in row.links]
    check(jobs.page_rank(spark, sf001).collect(), [row.url for row in parsed], links)
