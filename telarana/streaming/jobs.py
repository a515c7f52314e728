"""Streaming jobs over a folder of crawl tables: each takes ``(spark, folder)``,
runs its stream over ``capture_log`` until all available files are processed
(``availableNow``), and returns the final table it maintains.  All waiting files
form one micro-batch unless ``max_files_per_trigger`` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telarana.session import fresh_dir
from telarana.sources.tables import read_table, table_path
from telarana.streaming import captures as sc


def _run(query) -> None:
    query.awaitTermination()


def stream_latest_capture(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    root = fresh_dir(spark, "stream_latest_capture")
    stream = sc.capture_stream(spark, table_path(folder, "capture_log"), max_files_per_trigger)
    _run(sc.latest_capture_stream(stream, f"{root}/table", f"{root}/checkpoint"))
    return sc.read_upserted(spark, f"{root}/table", ["url"])


def stream_outcome_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    root = fresh_dir(spark, "stream_outcome_counts")
    stream = sc.capture_stream(spark, table_path(folder, "capture_log"), max_files_per_trigger)
    _run(sc.outcome_count_stream(stream, f"{root}/table", f"{root}/checkpoint"))
    return sc.read_upserted(spark, f"{root}/table", ["hour", "outcome"])


def stream_discovered_links(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    root = fresh_dir(spark, "stream_discovered_links")
    stream = sc.capture_stream(spark, table_path(folder, "capture_log"), max_files_per_trigger)
    _run(sc.discovered_link_stream(stream, f"{root}/pairs", f"{root}/checkpoint"))
    return sc.discovered_links(spark, f"{root}/pairs")


def _folded(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None, state_dir: str | None, index: bool = False) -> sc.StreamFold:
    root = state_dir or fresh_dir(spark, name)
    stream = sc.capture_stream(spark, table_path(folder, "capture_log"), max_files_per_trigger)
    start = (read_table(spark, folder, table) for table in ("crawl_frontier", "visited_pages", "crawl_errors"))
    fold, query = sc.crawl_stream(stream, f"{root}/state", *start, f"{root}/checkpoint", index=index)
    _run(query)
    return fold


def crawl_stream_captures(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Fold the capture log into the crawl state. With the same ``state_dir``, only new captures are read."""
    return _folded(spark, folder, "crawl_stream_captures", max_files_per_trigger, state_dir).output()


def stream_search_index(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Postings of all visited pages, kept current while the capture log streams in."""
    return _folded(spark, folder, "stream_search_index", max_files_per_trigger, state_dir, index=True).postings()
