"""Crawl state over several runs: budgets, new seedings and stopped runs."""

import datetime as dt

from telarana.plans import crawl


def _made_up_site(pages, timeouts=()):
    """A made-up site whose root links to ``pages`` pages, and the list of URLs that were requested."""
    requested = []
    now = dt.datetime(2026, 3, 1)

    def fetch(selection):
        urls = [(row.url, row.depth) for row in selection.collect()]
        requested.extend(url for url, _ in urls)
        links = "".join(f"<a href='http://s.test/{i}'>x</a>" for i in range(pages)).encode()
        rows = [(u, d, None, None, None, "timeout", "slow", now) if u in timeouts else (u, d, 200, None, links, None, None, now) for u, d in urls]
        schema = "url string, depth int, status int, charset string, body binary, failure string, message string, fetchedAt timestamp"
        return selection.sparkSession.createDataFrame(rows, schema)

    return fetch, requested


def test_budget_is_applied_before_fetching(spark, tmp_path):
    seeds = spark.createDataFrame([("http://s.test/",)], "value string")
    fetch, requested = _made_up_site(6, timeouts=("http://s.test/0",))
    store = crawl.initialize_crawl(spark, seeds, str(tmp_path / "s"))
    crawl.crawl_recursive(store, fetch, budget=3)
    # The root, two pages within the budget, and one in place of the page that timed out.
    assert sorted(set(requested)) == ["http://s.test/", "http://s.test/0", "http://s.test/1", "http://s.test/2"]


def test_new_seeding_replaces_state_and_other_runs_are_not_resumed(spark, tmp_path):
    seeds = spark.createDataFrame([("http://s.test/",)], "value string")
    fetch, requested = _made_up_site(3)
    store = crawl.initialize_crawl(spark, seeds, str(tmp_path / "s"))
    run = crawl.crawl_recursive(store, fetch)
    # As if the run had stopped before it was marked as finished.
    store.commit(run.batches[-1], run.levels[-1])
    other = spark.createDataFrame([("http://s.test/new",)], "value string")
    store = crawl.initialize_crawl(spark, other, store.root)
    assert [tuple(row) for row in store.read("frontier").select("url").collect()] == [("http://s.test/new",)]
    assert store.read("visited").count() == 0
    requested.clear()
    crawl.crawl_round(store, fetch)
    assert requested and set(requested) == {"http://s.test/new"}


def test_complete_but_unmarked_run_does_not_block(spark, tmp_path):
    seeds = spark.createDataFrame([("http://s.test/",), ("http://s.test/late",)], "value string")
    fetch, requested = _made_up_site(0, timeouts=("http://s.test/late",))
    store = crawl.initialize_crawl(spark, seeds, str(tmp_path / "s"))
    run = crawl.crawl_recursive(store, fetch)
    store.commit(run.batches[-1], run.levels[-1])
    requested.clear()
    crawl.crawl_recursive(store, _made_up_site(0)[0])
    assert store.read("visited").select("url").distinct().count() == 2
