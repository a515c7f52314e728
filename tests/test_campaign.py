"""Crawl campaigns: several runs on one store, stopped at every write, over made-up pages."""

import datetime as dt

import pytest

from telarana import schemas
from telarana.plans.campaign import run_campaign
from telarana.plans.crawl import recorded_fetcher
from telarana.plans.state import CrawlStore

LINKS = {
    "http://a.test/": ["http://a.test/1", "http://b.test/", "http://b.test/x"],
    "http://a.test/1": ["http://a.test/2", "http://c.test/no"],
    "http://a.test/2": ["http://a.test/3"],
    "http://b.test/": [],
    "http://b.test/x": ["http://b.test/y"],
}
SEEDS = ["http://a.test/", "http://slow.test/", "http://gone.test/page", "http://a.test/"]

#: State of every URL, with the number of the run that visited, failed or queued it.
EXPECTED = {
    ("http://a.test/", "visited", None, None, 2),
    # Queued by the first crawl, and visited by the second one as a page of a known site.
    ("http://a.test/1", "visited", None, None, 3),
    ("http://b.test/", "visited", None, None, 4),
    ("http://b.test/x", "visited", None, None, 4),
    ("http://gone.test/page", "errors", None, "HTTPError", 4),
    ("http://slow.test/", "frontier", 0, None, 1),
}


class Stopped(Exception):
    pass


def captures(spark):
    now = dt.datetime(2026, 3, 1)
    rows = [(url, 200, None, "".join(f"<a href='{link}'>x</a>" for link in links).encode(), None, None, now) for url, links in LINKS.items()]
    rows.append(("http://slow.test/", None, None, None, "timeout", "slow", now))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def campaign(spark, root):
    seeds = spark.createDataFrame([(url,) for url in SEEDS], "value string")
    return run_campaign(spark, seeds, root, recorded_fetcher(captures(spark)))


def test_runs_continue_from_each_other(spark, tmp_path):
    used = CrawlStore(spark, str(tmp_path / "s"))
    old = spark.createDataFrame([("http://old.test/", 0, True)], schemas.FRONTIER)
    used.write("frontier", old, 0)
    used.commit(0, {})
    done = campaign(spark, used.root)
    assert {tuple(row) for row in done.output().collect()} == EXPECTED
    totals = [spark.read.parquet(f"{used.root}/_stats/campaign-{n}").filter("origin is null").first() for n in (2, 3, 4)]
    assert [(row.visited, row.failed, row.timed_out, row.queued) for row in totals] == [(1, 0, 1, 3), (1, 0, 0, 0), (2, 1, 1, 0)]


@pytest.mark.parametrize("after", [4, 5, 9, 14])
def test_a_stop_changes_nothing(spark, tmp_path, monkeypatch, after):
    """Stops after a number of writes and marks; the next call ends the campaign."""
    left = [after]

    def stopping(write):
        def stop_or_write(*args, **kwargs):
            if left[0] == 0:
                left[0] = -1
                raise Stopped
            left[0] -= 1
            return write(*args, **kwargs)

        return stop_or_write

    for name in ("write", "commit", "start_from", "write_results"):
        monkeypatch.setattr(CrawlStore, name, stopping(getattr(CrawlStore, name)))
    with pytest.raises(Stopped):
        campaign(spark, str(tmp_path / "stopped"))
    assert {tuple(row) for row in campaign(spark, str(tmp_path / "stopped")).output().collect()} == EXPECTED
