"""Merging crawl stores and importing exported collections, with made-up records."""

import datetime as dt
import json

from telarana import schemas
from telarana.plans import jobs

EARLY, LATE = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def state(spark, queued, visited, failed):
    return (
        spark.createDataFrame([(url, depth, False) for url, depth in queued], schemas.FRONTIER),
        spark.createDataFrame([(url, False, title, None, title, None, at) for url, title, at in visited], schemas.VISITED),
        spark.createDataFrame([(url, False, kind, "x", at) for url, kind, at in failed], schemas.ERRORS),
    )


def test_merging_a_seeded_crawl_keeps_every_url(spark, sf001):
    merged = jobs.merge_crawl_stores(spark, sf001)
    stored = jobs._state(spark, sf001)
    known = {row.url for table in stored for row in table.select("url").collect()}
    rows = merged.collect()
    assert len({row.url for row in rows}) == len(rows) and known <= {row.url for row in rows}
    assert {row.url for row in stored[1].collect()} <= {row.url for row in rows if row.state == "visited"}
