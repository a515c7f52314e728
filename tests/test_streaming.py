"""Streams over the capture log equal their batch meaning, whatever the
micro-batching, arrival order or restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from telarana import schemas
from telarana.operators import captures as cap
from telarana.operators import extract
from telarana.operators.search import build_search_index
from telarana.session import fresh_dir, local_path
from telarana.sources.tables import read_table
from telarana.streaming import captures as sc
from telarana.streaming import jobs as stream_jobs

STATE_TABLES = ("crawl_frontier", "visited_pages", "crawl_errors")


@pytest.fixture(scope="module")
def split_folder(spark, odd):
    """The odd tables, with capture_log split into four files in shuffled order
    (late rows land in later files), so streams see several micro-batches."""
    root = fresh_dir(spark, "test_stream_input")
    captures = read_table(spark, odd, "capture_log")
    captures.repartition(4, F.xxhash64("url", "fetchedAt", "body")).write.parquet(f"{root}/capture_log.parquet")
    for name in STATE_TABLES:
        read_table(spark, odd, name).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _distinct_captures(spark, folder):
    return read_table(spark, folder, "capture_log").distinct()


def test_capture_files_are_several(split_folder):
    files = [f for f in os.listdir(local_path(f"{split_folder}/capture_log.parquet")) if f.endswith(".parquet")]
    assert len(files) == 4


def test_latest_capture_stream_equals_batch(spark, split_folder):
    got = stream_jobs.stream_latest_capture(spark, split_folder, max_files_per_trigger=1)
    distinct = _distinct_captures(spark, split_folder)
    counts = distinct.groupBy("url").agg(F.count(F.lit(1)).alias("captures"), F.max("fetchedAt").alias("newest"))
    assert _rows(got, ["url", "fetchedAt", "captures"]) == _rows(counts, ["url", "newest", "captures"])
    # Where the newest capture is unique, its status and failure are the ones kept.
    newest = distinct.join(counts, "url").where(F.col("fetchedAt") == F.col("newest"))
    single = newest.groupBy("url").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1).select("url")
    want = newest.join(single, "url").select("url", "status", "failure")
    assert _rows(got.join(single, "url"), ["url", "status", "failure"]) == _rows(want, ["url", "status", "failure"])


def test_outcome_count_stream_equals_batch(spark, split_folder):
    got = stream_jobs.stream_outcome_counts(spark, split_folder, max_files_per_trigger=1)
    want = (
        cap.classify(_distinct_captures(spark, split_folder))
        .groupBy(F.date_trunc("hour", "fetchedAt").alias("hour"), "outcome")
        .agg(F.count(F.lit(1)).alias("captures"))
    )
    assert _rows(got, ["hour", "outcome", "captures"]) == _rows(want, ["hour", "outcome", "captures"])


def test_discovered_link_stream_equals_batch(spark, split_folder):
    got = stream_jobs.stream_discovered_links(spark, split_folder, max_files_per_trigger=1)
    ok = cap.classify(read_table(spark, split_folder, "capture_log")).where(F.col("outcome") == "success")
    # A URL captured successfully twice: each capture's own links and time count.
    per_capture = extract.explode_items(
        extract.parse_pages(ok.select("url", "fetchedAt", "text")), ["url", "fetchedAt"], F.col("parsed.links"), "link"
    )
    want = per_capture.groupBy(F.col("link").alias("url")).agg(
        F.min("fetchedAt").alias("first_seen"), F.countDistinct("url").alias("pages")
    )
    assert _rows(got, ["url", "first_seen", "pages"]) == _rows(want, ["url", "first_seen", "pages"])


def test_discovered_links_resume_without_state(spark):
    root = fresh_dir(spark, "test_links")
    # Made-up captures: the second file holds an earlier sight of a link, and a replay.
    page = b"<a href='http://b.test/'>b</a>"
    files = [[("http://a.test/", 3), ("http://c.test/", 4)], [("http://a.test/", 2), ("http://a.test/", 3)]]
    for number, rows in enumerate(files):
        captures = [(url, 200, None, page, None, None, dt.datetime(2026, 3, day)) for url, day in rows]
        spark.createDataFrame(captures, schemas.RESPONSES).coalesce(1).write.parquet(f"{root}/in/part{number}")
        query = sc.discovered_link_stream(sc.capture_stream(spark, f"{root}/in/*"), f"{root}/pairs", f"{root}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == [] and query.lastProgress["numInputRows"] == 2
    got = sc.discovered_links(spark, f"{root}/pairs")
    first = F.date_format("first_seen", "yyyy-MM-dd").alias("day")
    assert [tuple(r) for r in got.select("url", first, "pages").collect()] == [("http://b.test/", "2026-03-02", 2)]


def _fold(spark, folder, root):
    return sc.StreamFold(spark, f"{root}/state", *[read_table(spark, folder, t) for t in STATE_TABLES])


def test_fold_is_independent_of_micro_batching(spark, split_folder):
    outputs = []
    for per_trigger in (1, None):
        root = fresh_dir(spark, "test_fold")
        fold = _fold(spark, split_folder, root)
        stream = sc.capture_stream(spark, f"{split_folder}/capture_log.parquet", per_trigger)
        fold.start(stream, f"{root}/checkpoint").awaitTermination()
        outputs.append(_rows(fold.output(), ["url", "state", "depth", "errorType"]))
    assert outputs[0] == outputs[1]
    urls = [r[0] for r in outputs[0]]
    assert len(urls) == len(set(urls))


def test_fold_restart_gives_same_state(spark, split_folder):
    source = local_path(f"{split_folder}/capture_log.parquet")
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    landing = fresh_dir(spark, "test_fold_landing")
    os.makedirs(local_path(landing))
    root = fresh_dir(spark, "test_fold_restart")
    # First run sees two files; the stream stops; two more files land; a second run resumes.
    for f in files[:2]:
        os.link(f"{source}/{f}", local_path(f"{landing}/{f}"))
    fold = _fold(spark, split_folder, root)
    fold.start(sc.capture_stream(spark, landing, 1), f"{root}/checkpoint").awaitTermination()
    for f in files[2:]:
        os.link(f"{source}/{f}", local_path(f"{landing}/{f}"))
    fold = _fold(spark, split_folder, root)
    fold.start(sc.capture_stream(spark, landing, 1), f"{root}/checkpoint").awaitTermination()
    resumed = _rows(fold.output(), ["url", "state", "depth", "errorType"])
    once = _rows(stream_jobs.crawl_stream_captures(spark, split_folder, None), ["url", "state", "depth", "errorType"])
    assert resumed == once


def test_fold_decides_by_newest_capture(spark):
    root = fresh_dir(spark, "test_fold_small")
    landing = f"{root}/landing"
    # Made-up sites and captures for the test.
    frontier = spark.createDataFrame(
        [("http://a.test/", 0, True), ("http://a.test/t", 0, False), ("http://a.test/done", 0, False)],
        "url string, depth int, baseDomain boolean",
    )
    visited = spark.createDataFrame([], schemas.VISITED)
    errors = spark.createDataFrame(
        [("http://a.test/done", False, "URLError", "refused", None)],
        "url string, baseDomain boolean, errorType string, message string, lastVisited timestamp",
    ).withColumn("lastVisited", F.to_timestamp(F.lit("2026-03-01 00:00:00")))
    rows = [
        ("http://a.test/", 200, "utf-8", b"<a href='http://a.test/new'>n</a><a href='http://b.test/'>b</a>", None, None, "2026-03-02 00:00:00"),
        ("http://a.test/", 500, None, b"", None, None, "2026-03-01 00:00:00"),
        ("http://a.test/t", None, None, None, "timeout", "timed out", "2026-03-02 00:00:00"),
        ("http://a.test/done", 200, None, b"<p>x", None, None, "2026-03-03 00:00:00"),
        ("http://c.test/", 404, None, b"", None, None, "2026-03-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "url string, status int, charset string, body binary, failure string, message string, ts string")
    df = df.select(*df.columns[:-1], F.to_timestamp("ts").alias("fetchedAt"))
    # The newer success arrives first, the older HTTP error later.
    late = F.col("status").eqNullSafe(500)
    df.where(~late).coalesce(1).write.parquet(f"{landing}/part1")
    df.where(late).coalesce(1).write.parquet(f"{landing}/part2")
    fold = sc.StreamFold(spark, f"{root}/state", frontier, visited, errors)
    fold.start(sc.capture_stream(spark, f"{landing}/*", 1), f"{root}/checkpoint").awaitTermination()
    got = {r.url: (r.state, r.depth, r.errorType) for r in fold.output().collect()}
    assert got == {
        "http://a.test/": ("visited", None, None),
        "http://a.test/t": ("frontier", 0, None),
        "http://a.test/done": ("errors", None, "URLError"),
        "http://a.test/new": ("frontier", 1, None),
        "http://c.test/": ("errors", None, "HTTPError"),
    }


def _rebuilt_postings(spark, folder):
    """The postings of a full rebuild: stored pages, and newest successful captures of other URLs."""
    visited, errors = read_table(spark, folder, "visited_pages"), read_table(spark, folder, "crawl_errors")
    known = visited.select("url").union(errors.select("url"))
    added = extract.page_records(extract.parse_pages(cap.successful_pages(read_table(spark, folder, "capture_log")).join(known, "url", "left_anti")))
    return build_search_index(visited.unionByName(added))


def test_streamed_index_and_tables_follow_each_micro_batch(spark, split_folder):
    root = fresh_dir(spark, "test_index")
    fold = sc.StreamFold(spark, f"{root}/state", *[read_table(spark, split_folder, t) for t in STATE_TABLES], index=True)
    columns = ["term", "url", "score"]
    seen = []

    def then_read(batch, batch_id):
        fold.fold(batch, batch_id)
        # Another job reads the tables and postings between two micro-batches.
        other = sc.StreamFold(spark, fold.root, *fold.start_state.values(), index=True)
        pages = other.tables()[1].select("url")
        assert pages.count() == pages.distinct().count()
        assert other.postings().join(pages, "url", "left_anti").isEmpty()
        seen.append(other.postings().count())
        # A repeated micro-batch changes nothing.
        fold.fold(batch.limit(1), batch_id)
        assert other.postings().count() == seen[-1]

    stream = sc.capture_stream(spark, f"{split_folder}/capture_log.parquet", 1)
    build_search_index(fold.start_state["visited"]).write.parquet(f"{fold.root}/first_postings")
    stream.writeStream.foreachBatch(then_read).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert len(seen) > 1
    assert _rows(fold.postings(), columns) == _rows(_rebuilt_postings(spark, split_folder), columns)
    assert _rows(stream_jobs.stream_search_index(spark, split_folder), columns) == _rows(fold.postings(), columns)


def test_newer_failures_withdraw_pages_their_terms_and_links(spark):
    empty = [spark.createDataFrame([], schema) for schema in (schemas.FRONTIER, schemas.VISITED, schemas.ERRORS)]
    root = fresh_dir(spark, "test_withdrawn")
    fold = sc.StreamFold(spark, f"{root}/state", *empty, index=True)
    spark.createDataFrame([], schemas.POSTINGS).write.parquet(f"{fold.root}/first_postings")
    page = b"<p>ciudad<a href='http://a.test/next'>x</a>"
    # Made-up captures of one page: a success, an older error, a timeout, and a new text without links.
    steps = [
        ((200, page, None, 2), {"http://a.test/": "visited", "http://a.test/next": "frontier"}, {"ciudad"}),
        ((500, b"", None, 1), {"http://a.test/": "visited", "http://a.test/next": "frontier"}, {"ciudad"}),
        ((None, None, "timeout", 3), {"http://a.test/": "frontier"}, set()),
        ((200, b"<p>playa", None, 4), {"http://a.test/": "visited"}, {"play"}),
    ]
    for number, ((status, body, failure, day), state, terms) in enumerate(steps):
        row = ("http://a.test/", status, None, body, failure, None, dt.datetime(2026, 3, day))
        fold.fold(spark.createDataFrame([row], schemas.RESPONSES), number)
        assert {row.url: row.state for row in fold.output().collect()} == state
        assert {row.term for row in fold.postings().collect()} - {"x"} == terms


def test_reading_postings_leaves_out_page_texts_and_pages_without_url(spark):
    empty = [spark.createDataFrame([], schema) for schema in (schemas.FRONTIER, schemas.VISITED, schemas.ERRORS)]
    fold = sc.StreamFold(spark, f"{fresh_dir(spark, 'test_read_postings')}/state", *empty, index=True)
    spark.createDataFrame([], schemas.POSTINGS).write.parquet(f"{fold.root}/first_postings")
    # Made-up captures: every row comes twice, one has no URL, and one page is captured again later.
    for number, pages in enumerate([{"http://a.test/": b"<p>ciudad", "http://b.test/": b"<p>playa", None: b"<p>monte"}, {"http://a.test/": b"<p>mar"}]):
        rows = [(url, 200, None, body, None, None, dt.datetime(2026, 3, 1 + number)) for url, body in pages.items()]
        fold.fold(spark.createDataFrame(rows * 2, schemas.RESPONSES), number)
    found = fold.postings()
    assert sorted(map(tuple, found.collect())) == [("mar", "http://a.test/", 1), ("play", "http://b.test/", 1)]
    assert "content" not in found._jdf.queryExecution().toString()
