"""Crawl state kept as Parquet: given base tables plus numbered batches.

No table format with transactions is assumed.  Each table is its base
snapshot (any Parquet path, never copied) plus ``<root>/<table>/batch=N``
folders.  A step writes batch ``N`` with overwrite and reads only batches
below ``N``, so replaying a step rewrites the same files and changes nothing.
A commit marker ``<root>/_commits/N`` is written last; a restart resumes after
the last committed batch.  The frontier holds every URL ever queued; finished
URLs are removed from it on read (``pending``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telarana import schemas
from telarana.functions.html import PARSED_TYPE
from telarana.operators.frontier import completed_urls, known_urls, pending
from telarana.session import list_dir, path_exists, read_marker, write_marker

RESULTS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("errorType", T.StringType()),
        T.StructField("errorMessage", T.StringType()),
        T.StructField("fetchedAt", T.TimestampType()),
        T.StructField("parsed", PARSED_TYPE),
    ]
)

TABLE_SCHEMAS = {"frontier": schemas.FRONTIER, "visited": schemas.VISITED, "errors": schemas.ERRORS}


class CrawlStore:
    """The three crawl tables of one state folder."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame | str | None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    # -- paths ------------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_dir(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/batch={batch}"

    # -- selections --------------------------------------------------------
    def write_selection(self, urls: DataFrame, batch: int) -> DataFrame:
        """Write the ``(url, depth)`` that batch ``batch`` will fetch, and read them back.

        The state is then searched for them once, and Spark knows the size of
        what it joins with captures: a small selection filters their scan."""
        path = self.batch_dir("_selection", batch)
        urls.select("url", F.col("depth").cast("int").alias("depth")).write.mode("overwrite").parquet(path)
        return self.spark.read.schema("url string, depth int").parquet(path)

    # -- reading ----------------------------------------------------------
    def _base(self, table: str) -> DataFrame | None:
        base = self.base.get(table)
        if base is None:
            return None
        if isinstance(base, str):
            return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(base)
        return base

    def read_batches(self, table: str, below: int | None = None, only: int | None = None) -> DataFrame | None:
        """Rows of the written batches (with a ``batch`` column), or None."""
        if not path_exists(self.spark, self.table_dir(table)) or not self.batches(table):
            return None
        schema = T.StructType(TABLE_SCHEMAS[table].fields + [T.StructField("batch", T.IntegerType())])
        df = self.spark.read.schema(schema).parquet(self.table_dir(table))
        start = self.first_batch()
        if start is not None:
            df = df.where(F.col("batch") >= start)
        if below is not None:
            df = df.where(F.col("batch") < below)
        if only is not None:
            df = df.where(F.col("batch") == only)
        return df

    def read(self, table: str, below: int | None = None) -> DataFrame:
        """Base snapshot plus batches ``< below`` (all batches when None)."""
        schema = TABLE_SCHEMAS[table]
        names = [f.name for f in schema.fields]
        parts = []
        base = self._base(table) if self.first_batch() is None else None
        if base is not None:
            parts.append(base.select(*names))
        delta = self.read_batches(table, below=below)
        if delta is not None:
            parts.append(delta.select(*names))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def state(self, below: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.read("frontier", below), self.read("visited", below), self.read("errors", below)

    def pending(self, below: int | None = None) -> DataFrame:
        frontier, visited, errors = self.state(below)
        return pending(frontier, visited, errors)

    # -- writing ----------------------------------------------------------
    def write(self, table: str, df: DataFrame, batch: int) -> None:
        """Overwrite batch ``batch`` of ``table`` with ``df`` (declared schema)."""
        schema = TABLE_SCHEMAS[table]
        out = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("overwrite").parquet(self.batch_dir(table, batch))

    def drop_batch(self, table: str, batch: int) -> None:
        """Remove batch ``batch`` of ``table``, a folder this store wrote."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.batch_dir(table, batch))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def batches(self, table: str) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.table_dir(table)):
            if name.startswith("batch="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    # -- per-level results (tokenised responses) ---------------------------
    def write_results(self, results: DataFrame, batch: int, more: bool = False) -> None:
        """Materialise a level's classified, tokenised responses once, so the
        page, link and error branches never re-fetch or re-tokenise."""
        results.write.mode("append" if more else "overwrite").parquet(self.batch_dir("_results", batch))

    def read_results(self, lo: int, hi: int) -> DataFrame | None:
        """Results of batches ``lo <= batch < hi``, or None when there are none."""
        have = [b for b in self.batches("_results") if lo <= b < hi]
        if not have:
            return None
        schema = T.StructType(RESULTS.fields + [T.StructField("batch", T.IntegerType())])
        df = self.spark.read.schema(schema).parquet(self.table_dir("_results"))
        return df.where((F.col("batch") >= lo) & (F.col("batch") < hi))

    # -- seeding ----------------------------------------------------------
    def start_from(self, batch: int) -> None:
        """Leave out the base tables and all batches before ``batch`` from now on."""
        write_marker(self.spark, f"{self.root}/_start", str(batch))

    def first_batch(self) -> int | None:
        text = read_marker(self.spark, f"{self.root}/_start")
        return int(text) if text else None

    # -- commits ----------------------------------------------------------
    def commit(self, batch: int, info: dict) -> None:
        write_marker(self.spark, f"{self.root}/_commits/{batch}", json.dumps(info, sort_keys=True))

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_dir(self.spark, f"{self.root}/_commits") if n.lstrip("-").isdigit())

    def commit_info(self, batch: int) -> dict | None:
        text = read_marker(self.spark, f"{self.root}/_commits/{batch}")
        return json.loads(text) if text else None

    def levels_of(self, run: str | None) -> tuple[list[int], list[dict]]:
        """Batches that the run of this name committed, and what their markers say."""
        marked = [(batch, self.commit_info(batch)) for batch in self.committed()] if run is not None else []
        own = [(batch, info) for batch, info in marked if info.get("run") == run]
        return [batch for batch, _ in own], [info for _, info in own]

    def next_batch(self) -> int:
        done = self.committed()
        return (done[-1] + 1) if done else 0


def crawl_output(frontier: DataFrame, visited: DataFrame, errors: DataFrame, *more: str) -> DataFrame:
    """One row per URL of the state: 'visited', 'errors' or 'frontier', with the columns ``more`` that all three tables have.

    Pending frontier rows carry their depth, error rows their type.  One
    aggregation by URL also guarantees a single row when the inputs overlap
    (visited wins over errors, errors over the frontier).
    """
    rows = (
        visited.select("url", F.lit(1).alias("p"), F.lit("visited").alias("state"), F.lit(None).cast("int").alias("depth"), F.lit(None).cast("string").alias("errorType"), *more)
        .unionByName(errors.select("url", F.lit(2).alias("p"), F.lit("errors").alias("state"), F.lit(None).cast("int").alias("depth"), "errorType", *more))
        .unionByName(frontier.select("url", F.lit(3).alias("p"), F.lit("frontier").alias("state"), "depth", F.lit(None).cast("string").alias("errorType"), *more))
    )
    best = rows.groupBy("url").agg(F.min_by(F.struct("state", "depth", "errorType", *more), F.struct("p", "depth")).alias("s"))
    return best.select("url", "s.state", F.col("s.depth").cast("int").alias("depth"), "s.errorType", *(f"s.{name}" for name in more))


def append_visited(store: CrawlStore, pages: DataFrame, batch: int) -> None:
    """Write page records as batch ``batch`` of the visited table.

    Records of URLs already visited or failed (in the base table or an
    earlier batch) are skipped, so a stored page is never replaced.  The batch
    is written with overwrite, so replaying it changes nothing.
    """
    done = completed_urls(store.read("visited", below=batch), store.read("errors", below=batch))
    store.write("visited", pages.join(done, "url", "left_anti"), batch)


def append_errors(store: CrawlStore, errors: DataFrame, batch: int) -> None:
    """Write error records as batch ``batch`` of the error table, skipping URLs
    already failed or visited (a visited page is never marked failed)."""
    done = completed_urls(store.read("visited", below=batch), store.read("errors", below=batch))
    store.write("errors", errors.join(done, "url", "left_anti"), batch)


def enqueue_links(store: CrawlStore, rows: DataFrame, batch: int) -> int:
    """Append frontier rows ``(url, depth, baseDomain)`` as batch ``batch``.

    URLs already queued, visited or failed are skipped (a queued URL keeps its
    first depth).  Returns the number of rows queued; an empty batch writes
    nothing.
    """
    known = known_urls(*store.state(below=batch))
    fresh = rows.select("url", "depth", "baseDomain").join(known, "url", "left_anti")
    store.write("frontier", fresh, batch)
    written = store.read_batches("frontier", only=batch)
    count = written.count() if written is not None else 0
    if count == 0:
        store.drop_batch("frontier", batch)
    return count
