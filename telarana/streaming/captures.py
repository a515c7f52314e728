"""Structured Streaming over the capture log.

Captures arrive as Parquet files in a landing folder and are read with a
declared schema.  Results never depend on micro-batch sizes or arrival order:

* ``latest_capture_stream`` and ``outcome_count_stream`` use Spark's state
  store: exact replays are dropped by ``dropDuplicates`` on the capture
  identity (the body enters as a SHA-256 digest), then an aggregation runs in
  update mode.  Keys never expire, so no watermark is set.
* ``discovered_link_stream`` keeps no state: each micro-batch stores the
  earliest time of its (link, page) pairs, and readers take the minimum, which
  is insensitive to replays and order.
* ``crawl_stream`` folds captures into crawl state (see ``streaming.fold``); it
  keeps its state in tables rather than the state store, because the state is
  the crawl's page records.

Every sink is an upsert by key into a merge-on-read table: micro-batch ``N``
overwrites ``<table>/batch_id=N`` (so a replayed batch rewrites the same
files) and readers take the newest batch per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telarana import schemas
from telarana.functions.html import parse_html
from telarana.operators.captures import classify
from telarana.operators.extract import explode_items
from telarana.streaming.fold import StreamFold

IDENTITY = ("url", "status", "charset", "body_digest", "failure", "message", "fetchedAt")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the capture files under ``path`` (a folder, a glob, or one file)."""
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"  # a one-file glob: the file source wants a pattern or folder
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _upsert_sink(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def read_upserted(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Newest row per key of a merge-on-read table."""
    df = spark.read.parquet(root)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    )


def _start(df: DataFrame, root: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(_upsert_sink(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _distinct_captures(stream: DataFrame) -> DataFrame:
    return stream.withColumn("body_digest", F.sha2(F.col("body"), 256)).dropDuplicates(list(IDENTITY))


# -- newest capture per URL ------------------------------------------------


def latest_capture_stream(stream: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert ``(url, status, failure, fetchedAt, captures)`` per URL."""
    order = F.struct(F.col("fetchedAt"), F.xxhash64("status", "charset", "body_digest", "failure", "message"))
    agg = (
        _distinct_captures(stream)
        .groupBy("url")
        .agg(
            F.max_by(F.struct("status", "failure", "fetchedAt"), order).alias("n"),
            F.count(F.lit(1)).alias("captures"),
        )
        .select("url", "n.status", "n.failure", "n.fetchedAt", "captures")
    )
    return _start(agg, root, checkpoint, once)


# -- outcome counts per hour ----------------------------------------------


def _utc_hour(when: str) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(when) / 3_600_000_000) * 3600)


def outcome_count_stream(stream: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert ``(hour, outcome, captures)`` over distinct captures."""
    counts = (
        classify(_distinct_captures(stream))
        .groupBy(_utc_hour("fetchedAt").alias("hour"), "outcome")
        .agg(F.count(F.lit(1)).alias("captures"))
    )
    return _start(counts, root, checkpoint, once)


# -- discovered links -----------------------------------------------------


def discovered_link_stream(stream: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store ``(url, page, first_seen)``: when each link was first seen on each
    page, over every successful capture.

    Each micro-batch writes the earliest times among its own captures and keeps
    no state, so its cost does not grow with the links found before."""
    pages = (
        classify(stream)
        .where(F.col("outcome") == "success")
        .select(F.col("url").alias("page"), "fetchedAt", parse_html(F.col("text")).alias("parsed"))
    )
    links = explode_items(pages, ["page", "fetchedAt"], F.col("parsed.links"), "url")
    sink = _upsert_sink(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(batch.groupBy("url", "page").agg(F.min("fetchedAt").alias("first_seen")), batch_id)

    writer = links.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def discovered_links(spark: SparkSession, root: str) -> DataFrame:
    """When each link was first seen, and on how many pages, over all micro-batches."""
    pairs = spark.read.parquet(root).groupBy("url", "page").agg(F.min("first_seen").alias("first_seen"))
    return pairs.groupBy("url").agg(F.min("first_seen").alias("first_seen"), F.count(F.lit(1)).alias("pages"))


# -- folding captures into crawl state ------------------------------------


def crawl_stream(
    stream: DataFrame,
    root: str,
    frontier: DataFrame,
    visited: DataFrame,
    errors: DataFrame,
    checkpoint: str,
    max_depth: int = 1,
    all_links: bool = False,
    once: bool = True,
    index: bool = False,
) -> tuple[StreamFold, StreamingQuery]:
    """Fold a stream of responses into the crawl state kept under ``root``.

    Returns the fold (whose ``tables()``, ``output()`` and, with ``index``,
    ``postings()`` read the current state) and the running query.
    """
    fold = StreamFold(stream.sparkSession, root, frontier, visited, errors, max_depth, all_links, index)
    return fold, fold.start(stream, checkpoint, once)


__all__ = [
    "crawl_stream",
    "capture_stream",
    "latest_capture_stream",
    "outcome_count_stream",
    "discovered_link_stream",
    "discovered_links",
    "read_upserted",
    "StreamFold",
]
