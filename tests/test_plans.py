"""Physical plan properties that the jobs rely on at scale."""

import pytest

from telarana.operators import frontier
from telarana.plans import jobs
from telarana.sources.tables import read_table


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, folder: frontier.crawl_budget(jobs.scan_frontier(spark, folder), 200),
        lambda spark, folder: jobs.top_linked_urls(spark, folder),
        lambda spark, folder: jobs.search_top_k(spark, folder),
    ],
    ids=["crawl_budget", "top_linked_urls", "search_top_k"],
)
def test_rank_bound_is_applied_before_the_shuffle(spark, sf001, build):
    plan = plan_of(build(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_newest_capture_aggregates_partially(spark, sf001):
    from telarana.operators.captures import newest_captures

    plan = plan_of(newest_captures(read_table(spark, sf001, "capture_log")))
    assert "partial_max_by" in plan


NAMES = [
    "url_parts", "scan_frontier", "fetch_recorded", "select_in_depth", "unseen_links", "known_origin_links",
    "new_origin_links", "error_breakdown", "capture_outcome_rates", "origin_link_graph", "top_linked_urls",
    "duplicate_content_pages", "site_root_status", "recrawl_candidates", "search_top_k", "broken_links",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_cartesian_product(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_counts_are_the_only_rows_a_crawl_brings_to_the_driver(spark, sf001):
    run = jobs.run_crawl(spark, sf001, jobs.crawls.CrawlSettings(mode="normal"), "test_plan_counts")
    assert set(run.levels[0]["counts"]) == {"visited", "failed", "timed_out", "queued"}
    assert all(isinstance(v, int) for v in run.levels[0]["counts"].values())
