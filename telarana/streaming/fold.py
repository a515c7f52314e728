"""Crawl state and search index that follow a stream of captures.

Each micro-batch decides the URLs whose newest capture it holds, and then writes rows for the URLs that
this touches, and only those: to the frontier, visited and error tables and, if wanted, the postings. A
row says that its URL has this record now, or that the table no longer has the URL. A marker written
last makes all of them visible together, so other jobs read a whole state at any time. A repeated
micro-batch that has its marker is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telarana import schemas
from telarana.functions.html import parse_html
from telarana.functions.urls import url_is_root
from telarana.operators.captures import capture_fingerprint, classify, error_records, newest_captures
from telarana.operators.extract import explode_items, kept_links, page_records
from telarana.operators.search import build_search_index
from telarana.plans.state import crawl_output
from telarana.session import fresh_dir, list_dir, path_exists, write_marker


class StreamFold:
    """Crawl state built from a start state and a stream of captures.

    Visited and failed URLs of the start state are final. Every other captured URL is decided by its
    newest capture, whatever the order of arrival. With ``index``, postings of all visited pages are
    kept as well. Another job that makes a fold with the same folder and start state reads what the
    finished micro-batches have left.
    """

    def __init__(
        self, spark, root: str, frontier: DataFrame, visited: DataFrame, errors: DataFrame, max_depth: int = 1, all_links: bool = False, index: bool = False
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start_state = {"frontier": frontier, "visited": visited, "errors": errors}
        self.max_depth = max_depth
        self.all_links = all_links
        self.index = index

    # -- micro-batches -----------------------------------------------------
    def last_batch(self) -> int:
        """The newest finished micro-batch, or -1."""
        return max(map(int, list_dir(self.spark, f"{self.root}/_finished")), default=-1)

    def _batches(self, table: str, upto: int) -> DataFrame | None:
        if not list_dir(self.spark, f"{self.root}/{table}") or upto < 0:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("batch_id") <= upto)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch_id={batch_id}")

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the tables up to date with one micro-batch."""
        if batch_id <= self.last_batch():
            return
        self._decide(batch, batch_id)
        decided = self._batches("decisions", batch_id)
        new = decided.where(F.col("batch_id") == batch_id)
        ok, gone = new.where(F.col("outcome") == "success"), F.lit(True).alias("deleted")
        self._write(page_records(new, "fetchedAt", (F.col("outcome") != "success").alias("deleted")), "visited", batch_id)
        failed = error_records(new).withColumn("deleted", F.lit(False))
        self._write(failed.unionByName(new.where(F.col("outcome") != "error").select("url", gone), allowMissingColumns=True), "errors", batch_id)
        linking = ok.where(F.col("depth") + 1 <= self.max_depth).withColumn("src", F.col("url"))
        self._write(explode_items(linking, ["src", (F.col("depth") + 1).alias("depth")], kept_links(self.all_links), "url").distinct(), "links", batch_id)
        self._write(self._frontier_rows(decided, new, self._batches("links", batch_id)), "frontier", batch_id)
        if self.index:
            pages = self._batches("visited", batch_id).where((F.col("batch_id") == batch_id) & ~F.col("deleted"))
            self._write(build_search_index(pages), "postings", batch_id)
        write_marker(self.spark, f"{self.root}/_finished/{batch_id}", "")

    def _decide(self, batch: DataFrame, batch_id: int) -> None:
        """Store the URLs whose newest capture arrived in this micro-batch, classified and tokenised.

        The start state and the earlier decisions are first reduced to the micro-batch's URLs with
        semi-joins, whose small side Spark can broadcast.
        """
        urls = batch.select("url").distinct()
        final = self.start_state["visited"].select("url").unionByName(self.start_state["errors"].select("url")).join(urls, "url", "left_semi")
        newest = newest_captures(batch).join(final, "url", "left_anti").withColumn("fp", capture_fingerprint())
        prior = self._batches("decisions", batch_id - 1)
        if prior is not None:
            best = prior.join(urls, "url", "left_semi").groupBy("url").agg(F.max(F.struct("fetchedAt", "fp")).alias("prior"))
            newest = newest.join(best, "url", "left").where(F.col("prior").isNull() | (F.struct("fetchedAt", "fp") > F.col("prior"))).drop("prior")
        depth = self.start_state["frontier"].join(urls, "url", "left_semi").groupBy("url").agg(F.min("depth").alias("depth"))
        decided = classify(newest.join(depth, "url", "left").withColumn("depth", F.coalesce("depth", F.lit(0)).cast("int")))
        parsed = parse_html(F.when(F.col("outcome") == "success", F.col("text"))).alias("parsed")
        self._write(decided.select("url", "depth", "fp", "outcome", "errorType", "errorMessage", "fetchedAt", parsed), "decisions", batch_id)

    def _frontier_rows(self, decided: DataFrame, new: DataFrame, links: DataFrame) -> DataFrame:
        """Frontier rows for the URLs decided now and for those that their pages link to, or did before."""
        moved = links.join(new.select(F.col("url").alias("src")), "src", "left_semi").select("url")
        touched = new.select("url").union(moved).distinct().checkpoint()
        latest = decided.groupBy("url").agg(F.max_by(F.struct("outcome", "depth", "batch_id"), F.struct("fetchedAt", "fp")).alias("last"))
        # Links count while the micro-batch that found them holds the page's newest capture.
        pages = latest.select(F.col("url").alias("src"), F.col("last.batch_id").alias("batch_id"))
        linked = links.join(touched, "url", "left_semi").join(pages, ["src", "batch_id"], "left_semi").groupBy("url").agg(F.min("depth").alias("linked"))
        start = lambda table: self.start_state[table].join(touched, "url", "left_semi")
        final = start("visited").select("url").unionByName(start("errors").select("url")).distinct().withColumn("final", F.lit(True))
        queued = start("frontier").groupBy("url").agg(F.min("depth").alias("queued"))
        rows = touched.join(latest, "url", "left").join(linked, "url", "left").join(final, "url", "left").join(queued, "url", "left")
        is_done = F.col("final").isNotNull() | F.coalesce(F.col("last.outcome") != "timeout", F.lit(False))
        depth = F.when(~is_done, F.coalesce("queued", F.col("last.depth"), "linked")).cast("int")
        return rows.select("url", depth.alias("depth"), url_is_root("url").alias("baseDomain"), depth.isNull().alias("deleted"))

    # -- reading -----------------------------------------------------------
    def _newest(self, table: str) -> DataFrame | None:
        """The newest row of each URL that finished micro-batches have touched."""
        rows = self._batches(table, self.last_batch())
        if rows is None:
            return None
        values = [name for name in rows.columns if name != "url"]
        return rows.groupBy("url").agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select("url", "v.*")

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The frontier, visited and error tables as of the last finished micro-batch."""
        found = []
        for table, start in self.start_state.items():
            newest = self._newest(table)
            if newest is not None:
                start = start.join(newest.select("url"), "url", "left_anti").select(*start.columns).unionByName(newest.where("not deleted").select(*start.columns))
            found.append(start)
        return tuple(found)

    def output(self) -> DataFrame:
        return crawl_output(*self.tables())

    def postings(self) -> DataFrame:
        """Postings of all pages visited as of the last finished micro-batch.

        A page's terms are those written with its newest record, so an update withdraws the earlier ones.
        """
        first = self.spark.read.schema(schemas.POSTINGS).parquet(f"{self.root}/first_postings")
        last = self.last_batch()
        pages, rows = self._batches("visited", last), self._batches("postings", last)
        if pages is None:
            return first
        newest = F.max("batch_id").over(Window.partitionBy("url"))
        replaced = pages.select("url", "batch_id", newest.alias("newest")).where("batch_id < newest").select("url", "batch_id")
        # Stored, so that Spark knows their size: while they are few, it drops their terms without a shuffle of all postings.
        path = fresh_dir(self.spark, "replaced_pages")
        replaced.write.parquet(path)
        replaced = self.spark.read.schema(replaced.schema).parquet(path)
        current = rows.where(F.col("url").isNotNull()).join(replaced, ["url", "batch_id"], "left_anti")
        return first.unionByName(current.select(*first.columns))

    # -- running -----------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
        if self.index and not path_exists(self.spark, f"{self.root}/first_postings/_SUCCESS"):
            build_search_index(self.start_state["visited"]).write.mode("overwrite").parquet(f"{self.root}/first_postings")
        writer = stream.writeStream.foreachBatch(self.fold).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer
        return writer.start()
