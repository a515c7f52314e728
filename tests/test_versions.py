"""Versions of captured pages, against a plain walk over each page's captures. The pages are made up."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from telarana import schemas
from telarana.operators.versions import page_versions, pages_as_of

START = dt.datetime(2026, 3, 1)
BODIES = {
    "a": "<title>One</title><body><p>first</p></body>",
    "a, other markup": "<title>One</title><body><div class='x'><p>first</p></div></body>",
    "b": "<title>One</title><body><p>second</p></body>",
    "no title": "<body><p>first</p></body>",
    "empty title": "<title></title><body><p>first</p></body>",
    "heading": "<title>One</title><body><h2>first</h2></body>",
    "author": "<title>One</title><meta name='author' content='x'><body><p>first</p></body>",
}


def capture(url, hour, body, status=200, failure=None):
    return (url, None if failure else status, None, BODIES[body].encode() if body else None, failure, failure, START + dt.timedelta(hours=hour))


def versions_of(spark, rows, path):
    return page_versions(spark.createDataFrame(rows, schemas.RESPONSES).repartition(5), str(path))


def hours(row):
    return tuple(None if time is None else (time - START) // dt.timedelta(hours=1) for time in (row.valid_from, row.valid_to, row.last_seen))


def test_versions_by_hand(spark, tmp_path):
    rows = [
        capture("u", 0, "a"),
        capture("u", 1, "a, other markup"),
        capture("u", 2, None, failure="timeout"),
        capture("u", 3, "b", status=500),
        capture("u", 4, "a"),
        capture("u", 5, "b"),
        capture("u", 5, "b"),
        capture("u", 6, "a"),
        capture("v", 3, None, failure="URLError"),
        capture("w", 3, "author"),
        capture("w", 4, "heading"),
    ]
    found = versions_of(spark, rows, tmp_path / "v")
    got = {(row.url, row.version): (*hours(row), row.title, row.content) for row in found.collect()}
    assert got == {
        ("u", 1): (0, 5, 4, "One", "first"),
        ("u", 2): (5, 6, 5, "One", "second"),
        ("u", 3): (6, None, 6, "One", "first"),
        ("w", 1): (3, 4, 3, "One", "first"),
        ("w", 2): (4, None, 4, "One", ""),
    }
    then = pages_as_of(found, F.lit(START + dt.timedelta(hours=5)))
    assert [(row.url, row.version) for row in then.orderBy("url").collect()] == [("u", 2), ("w", 2)]


@pytest.fixture
def small_ranges(spark):
    """Keeps Spark from putting the few rows of a test into one range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_page_with_most_captures_equals_a_plain_walk(spark, tmp_path, small_ranges):
    """One page has so many captures that several ranges hold them."""
    random.seed(3)
    names = ["a", "a", "a", "a, other markup", "b", "no title", "empty title"]
    rows = [capture("hot", hour, random.choice(names)) for hour in range(600)]
    rows += [capture(f"u{i % 40}", i, random.choice(names)) for i in range(300)]
    found = versions_of(spark, rows, tmp_path / "v")
    ranges = spark.read.parquet(str(tmp_path / "v" / "captures")).where("url = 'hot'").select("range").distinct().count()
    assert ranges > 1

    alike = {BODIES[name].encode(): name.split(",")[0] for name in BODIES}
    want = set()
    for url, group in groupby(sorted(rows, key=lambda row: (row[0], row[6])), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda row: alike[row[3]])]
        for number, run in enumerate(runs, 1):
            after = runs[number][0][6] if number < len(runs) else None
            want.add((url, number, run[0][6], after, run[-1][6]))
    assert {tuple(row)[:5] for row in found.collect()} == want


def test_no_captures(spark, tmp_path):
    assert versions_of(spark, [], tmp_path / "v").count() == 0
