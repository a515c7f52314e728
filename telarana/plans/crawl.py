"""Crawl rounds over a :class:`CrawlStore`.

A round selects pending URLs by mode, fetches them (recorded captures or live
HTTP), classifies each response, tokenises the successes once, and stores the
level as one batch: new frontier rows first, then page records, then error
records, then a commit marker.  A recursive crawl repeats this level by level
on exactly the URLs the previous level queued.  Only counters reach the
driver; every row stays in Spark.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telarana import schemas
from telarana.functions.html import parse_html
from telarana.functions.urls import strip_ws, url_is_root, url_origin
from telarana.operators.captures import classify, newest_captures
from telarana.operators.extract import explode_items, kept_links, page_records
from telarana.operators.frontier import (
    crawl_budget,
    depth_gate,
    known_urls,
    link_rows,
    pending,
    select_explore,
    select_in_depth,
    select_normal,
    unique_urls,
)
from telarana.plans.index import BucketedTables
from telarana.plans.state import CrawlStore, crawl_output

MODES = ("normal", "explore", "in-depth")

# A fetcher answers a selection (url, depth) with responses that keep depth.
# One that also has a method ``in_turn`` keeps a queue per origin and spends the
# origin's budget itself.
Fetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CrawlSettings:
    """Flags of one crawl run (see :func:`resolve_settings` for mode presets)."""

    mode: str = "normal"
    limit: int = 1016
    max_depth: int = 1
    budget: int | None = 200
    all_links: bool = False
    recursive: bool = False

    def validate(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.limit is not None and self.limit < 0:
            raise ValueError("limit must be >= 0")
        if self.max_depth < 0:
            raise ValueError("max_depth must be >= 0")
        if self.budget is not None and self.budget < 0:
            raise ValueError("budget must be >= 0 or None")


def resolve_settings(settings: CrawlSettings) -> CrawlSettings:
    """Apply mode presets: explore forces one pass with all links; in-depth
    forces recursion with internal links only."""
    settings.validate()
    if settings.mode == "explore":
        return CrawlSettings("explore", settings.limit, settings.max_depth, settings.budget, True, False)
    if settings.mode == "in-depth":
        return CrawlSettings("in-depth", settings.limit, settings.max_depth, settings.budget, False, True)
    return settings


# -- seeds ---------------------------------------------------------------


def seed_frontier(lines: DataFrame) -> DataFrame:
    """Distinct stripped, non-blank seed lines as depth-0 frontier rows."""
    url = strip_ws(F.col("value"))
    return (
        lines.select(url.alias("url"))
        .where(F.col("url") != "")
        .distinct()
        .select("url", F.lit(0).cast("int").alias("depth"), url_is_root("url").alias("baseDomain"))
    )


def initialize_crawl(spark: SparkSession, lines: DataFrame, root: str, run: str | None = None) -> CrawlStore:
    """Start a new crawl state at ``root``: seeds as the frontier, empty
    visited and error tables, with declared schemas.

    State that an earlier crawl left there is replaced: its batches stay as
    files, but the store reads only from the new seeding on.  A seeding of
    the name ``run`` happens once: called again after a stop or later runs, it
    changes nothing.
    """
    store = CrawlStore(spark, root)
    done, _ = store.levels_of(run)
    if done:
        first = store.first_batch()
        if first is None or first < done[-1]:
            store.start_from(done[-1])
        return store
    batch = store.next_batch() if any(b >= 0 for b in store.committed()) else -1
    store.write("frontier", seed_frontier(lines), batch)
    store.write("visited", spark.createDataFrame([], schemas.VISITED), batch)
    store.write("errors", spark.createDataFrame([], schemas.ERRORS), batch)
    store.commit(batch, {"initialized": True, "run": run})
    store.start_from(batch)
    return store


# -- fetching ------------------------------------------------------------


def recorded_fetcher(captures: DataFrame) -> Fetcher:
    """Answer a selection from recorded captures (newest wins, none is a 404)."""

    def fetch(selection: DataFrame) -> DataFrame:
        relevant = captures.join(selection.select("url"), "url", "left_semi")
        newest = newest_captures(relevant).withColumn("_captured", F.lit(True))
        return selection.join(newest, "url", "left").select(
            "url",
            "depth",
            F.when(F.col("_captured").isNull(), F.lit(404)).otherwise(F.col("status")).cast("int").alias("status"),
            "charset",
            "body",
            "failure",
            "message",
            "fetchedAt",
        )

    return fetch


# -- one level -----------------------------------------------------------


def _select(store: CrawlStore, batch: int, settings: CrawlSettings) -> DataFrame:
    frontier, visited, errors = store.state(below=batch)
    rows = pending(frontier, visited, errors)
    if settings.mode == "explore":
        return select_explore(rows)
    if settings.mode == "in-depth":
        return select_in_depth(rows, visited)
    return select_normal(rows, settings.limit)


def _used_budget(store: CrawlStore, run_start: int, batch: int) -> DataFrame | None:
    """Stored pages and errors per origin in this run, before ``batch``."""
    results = store.read_results(run_start, batch)
    if results is None:
        return None
    return (
        results.where(F.col("outcome") != "timeout")
        .groupBy(url_origin("url").alias("origin"))
        .agg(F.count(F.lit(1)).cast("int").alias("used"))
    )


def _queues(selection: DataFrame, budget: int, used: DataFrame | None) -> DataFrame:
    """The selection with the origin of each URL and what is left of its budget, for fetchers that keep a queue per origin."""
    rows = selection.select("url", "depth", url_origin("url").alias("origin"))
    if used is None:
        return rows.withColumn("left", F.lit(budget)).where(F.col("left") > 0)
    rows = rows.join(used, "origin", "left")
    return rows.select("url", "depth", "origin", (F.lit(budget) - F.coalesce("used", F.lit(0))).alias("left")).where(F.col("left") > 0)


def _answer_within_budget(
    store: CrawlStore, batch: int, selection: DataFrame, answer: Callable[..., DataFrame], budget: int, run_start: int
) -> DataFrame:
    """Request per origin only the smallest (depth, url) that fit in the
    remaining budget; the rest stay queued untried.  Timeouts use no budget, so
    further URLs take their places, turn by turn, until the budget is used."""
    results = answer(crawl_budget(selection, budget, _used_budget(store, run_start, batch)).select("url", "depth"))
    timed_out = results.where(F.col("outcome") == "timeout").count()
    while timed_out:
        untried = selection.join(results.select("url"), "url", "left_anti")
        turn = crawl_budget(untried, budget, _used_budget(store, run_start, batch + 1)).select("url", "depth").checkpoint()
        if turn.isEmpty():
            break
        results = answer(turn, more=True)
        before, timed_out = timed_out, results.where(F.col("outcome") == "timeout").count()
        if timed_out == before:
            break
    return results


def run_level(
    store: CrawlStore,
    batch: int,
    selection: DataFrame,
    fetch: Fetcher,
    settings: CrawlSettings,
    visited_at: _dt.datetime,
    run_start: int,
    level: int,
    known: DataFrame | None = None,
    run: str | None = None,
) -> dict:
    """Fetch, classify, tokenise and store one level as batch ``batch``.

    The marker of the last level also says that the run is finished, so no
    stop can fall between the two.

    ``known``, when given, is a bucketed snapshot of the URLs the state knew
    when the run started; new links are then checked against it and against
    the run's own batches, with no shuffle of the snapshot.
    """
    when = F.coalesce(F.col("fetchedAt"), F.lit(visited_at).cast("timestamp"))

    def answer(urls: DataFrame, more: bool = False, ask: Fetcher = fetch) -> DataFrame:
        results = classify(ask(urls)).select(
            "url",
            F.col("depth").cast("int").alias("depth"),
            "outcome",
            "errorType",
            "errorMessage",
            when.alias("fetchedAt"),
            parse_html(F.when(F.col("outcome") == "success", F.col("text"))).alias("parsed"),
        )
        store.write_results(results, batch, more)
        return store.read_results(batch, batch + 1)

    if settings.recursive and settings.budget is not None and hasattr(fetch, "in_turn"):
        results = answer(_queues(selection, settings.budget, _used_budget(store, run_start, batch)), ask=fetch.in_turn)
    elif settings.recursive and settings.budget is not None:
        results = _answer_within_budget(store, batch, selection, answer, settings.budget, run_start)
    else:
        results = answer(selection)

    frontier, visited, errors = store.state(below=batch)
    successes = results.where(F.col("outcome") == "success")
    edges = explode_items(successes, [F.col("depth").alias("parent_depth")], kept_links(settings.all_links), "url")
    # The new frontier rows are written once and counted from the written
    # batch, so the anti-join against the whole state runs a single time.
    if known is None:
        queued = link_rows(edges, frontier, visited, errors, settings.max_depth)
    else:
        queued = _new_links(store, edges, known, run_start, batch, settings.max_depth)
    store.write("frontier", queued, batch)
    queued_count = store.read_batches("frontier", only=batch).count()
    has_links = queued_count > 0
    store.write("visited", page_records(successes), batch)
    store.write(
        "errors",
        results.where(F.col("outcome") == "error").select(
            "url",
            url_is_root("url").alias("baseDomain"),
            "errorType",
            F.col("errorMessage").alias("message"),
            F.col("fetchedAt").alias("lastVisited"),
        ),
        batch,
    )
    counts = (
        results.groupBy()
        .agg(
            F.count_if(F.col("outcome") == "success").alias("visited"),
            F.count_if(F.col("outcome") == "error").alias("failed"),
            F.count_if(F.col("outcome") == "timeout").alias("timed_out"),
        )
        .first()
        .asDict()
    )
    counts["queued"] = queued_count
    info = {
        "level": level,
        "run_start": run_start,
        "settings": asdict(settings),
        "visited_at": visited_at.isoformat(),
        "has_links": has_links,
        "counts": counts,
        "run": run,
        "finished": not (settings.recursive and has_links),
    }
    store.commit(batch, info)
    return info


def _new_links(store: CrawlStore, edges: DataFrame, known: DataFrame, run_start: int, batch: int, max_depth: int) -> DataFrame:
    """Link rows not in the run-start snapshot ``known`` nor in the run's
    batches before ``batch``; each queued once at its smallest depth."""
    fresh = unique_urls(depth_gate(edges, max_depth)).join(known, "url", "left_anti")
    for table in ("frontier", "visited", "errors"):
        added = store.read_batches(table, below=batch)
        if added is not None:
            fresh = fresh.join(added.where(F.col("batch") >= run_start).select("url"), "url", "left_anti")
    return fresh.select("url", "depth", url_is_root("url").alias("baseDomain"))


# -- runs ----------------------------------------------------------------


@dataclass
class CrawlRun:
    """What a run did: its batches and per-level counters."""

    store: CrawlStore
    batches: list[int]
    levels: list[dict]

    def output(self) -> DataFrame:
        """One row per URL of the final state."""
        frontier, visited, errors = self.store.state()
        return crawl_output(frontier, visited, errors)


def crawl(
    store: CrawlStore,
    fetch: Fetcher,
    settings: CrawlSettings,
    visited_at: _dt.datetime | None = None,
    run: str | None = None,
) -> CrawlRun:
    """Run one crawl (a single round, or levels until none remain).

    With a name for the ``run``, a call after a stop continues that run, and a
    call after its end returns what it did and fetches nothing.  Names are
    unique within a store.  Without a name, a call resumes an unfinished
    recursive run of the same settings, or else starts a new one.  The next
    level of a resumed run is the URLs its last stored batch queued.
    """
    settings = resolve_settings(settings)
    if visited_at is None:
        visited_at = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    batch = store.next_batch()
    levels: list[dict] = []
    batches: list[int] = []
    selection = None
    if run is None:
        last = store.commit_info(batch - 1) if batch > 0 else None
        resumed = last and not last.get("finished") and last.get("run") is None and last.get("settings") == asdict(settings)
    else:
        batches, levels = store.levels_of(run)
        last = levels[-1] if levels else None
        resumed = last is not None
        if resumed and last["settings"] != asdict(settings):
            raise ValueError(f"run {run!r} was started with other settings")
        if resumed and last["finished"]:
            return CrawlRun(store, batches, levels)
        if resumed and batches[-1] != batch - 1:
            raise ValueError(f"run {run!r} cannot continue: other runs have changed the state since")
    if resumed:
        selection = _next_level(store, batch - 1, last)
    if selection is not None:
        run_start = last["run_start"]
        level = last["level"] + 1
        visited_at = _dt.datetime.fromisoformat(last["visited_at"])
    else:
        run_start = batch
        level = 0
        selection = store.write_selection(_select(store, batch, settings), batch)
    tables =BucketedTables(store.spark, f"{store.root}/_index/run={run_start}-{uuid.uuid4().hex[:8]}") if settings.recursive else None
    known = None
    try:
        while selection is not None and not selection.isEmpty():
            if tables is not None and known is None:
                known = tables.write(known_urls(*store.state(below=run_start)), "known_urls")
            info = run_level(store, batch, selection, fetch, settings, visited_at, run_start, level, known, run)
            levels.append(info)
            batches.append(batch)
            if not settings.recursive:
                break
            selection = _next_level(store, batch, info)
            batch += 1
            level += 1
    finally:
        if tables is not None:
            tables.drop()
    if run is not None and not batches:
        # Remembered, so that this run selects nothing later either.
        counts = dict.fromkeys(("visited", "failed", "timed_out", "queued"), 0)
        levels, batches = [{"run": run, "settings": asdict(settings), "finished": True, "counts": counts}], [batch]
        store.commit(batch, levels[0])
    return CrawlRun(store, batches, levels)


def crawl_round(
    store: CrawlStore,
    fetch: Fetcher,
    mode: str = "normal",
    limit: int | None = 1016,
    max_depth: int = 1,
    all_links: bool = False,
    visited_at: _dt.datetime | None = None,
    run: str | None = None,
) -> CrawlRun:
    """One pass in ``normal`` or ``explore`` mode: select, fetch, classify,
    tokenise, queue new links and store the level.  ``in-depth`` mode always
    recurses; use :func:`crawl_recursive` for it."""
    if mode == "in-depth":
        raise ValueError("in-depth mode always recurses; use crawl_recursive")
    settings = CrawlSettings(mode, limit, max_depth, None, all_links, False)
    return crawl(store, fetch, settings, visited_at, run)


def crawl_recursive(
    store: CrawlStore,
    fetch: Fetcher,
    mode: str = "normal",
    limit: int | None = 1016,
    max_depth: int = 1,
    budget: int | None = 200,
    all_links: bool = False,
    visited_at: _dt.datetime | None = None,
    run: str | None = None,
) -> CrawlRun:
    """Crawl level by level from a ``normal`` or ``in-depth`` selection,
    following only the URLs each level newly queued, within ``max_depth`` and
    ``budget`` stored pages and errors per origin.  A stopped run resumes
    from its last stored level."""
    if mode == "explore":
        raise ValueError("explore mode never recurses; use crawl_round")
    settings = CrawlSettings(mode, limit, max_depth, budget, all_links, True)
    return crawl(store, fetch, settings, visited_at, run)


def _next_level(store: CrawlStore, batch: int, info: dict) -> DataFrame | None:
    if not info.get("has_links"):
        return None
    return store.read_batches("frontier", only=batch).select("url", "depth")


def crawl_stats(store: CrawlStore, run: CrawlRun) -> DataFrame:
    """Counters per origin and in total (origin NULL) over the run's batches:
    visited, failed and timed-out selected URLs, and newly queued URLs."""
    if not run.batches or store.read_results(run.batches[0], run.batches[-1] + 1) is None:
        spark = store.spark
        return spark.createDataFrame([(None, 0, 0, 0, 0)], "origin string, visited bigint, failed bigint, timed_out bigint, queued bigint")
    lo, hi = run.batches[0], run.batches[-1] + 1
    results = store.read_results(lo, hi).select(
        url_origin("url").alias("origin"),
        (F.col("outcome") == "success").cast("long").alias("visited"),
        (F.col("outcome") == "error").cast("long").alias("failed"),
        (F.col("outcome") == "timeout").cast("long").alias("timed_out"),
        F.lit(0).cast("long").alias("queued"),
    )
    queued = store.read_batches("frontier")
    rows = results
    if queued is not None:
        rows = rows.unionByName(
            queued.where((F.col("batch") >= lo) & (F.col("batch") < hi)).select(
                url_origin("url").alias("origin"),
                F.lit(0).cast("long").alias("visited"),
                F.lit(0).cast("long").alias("failed"),
                F.lit(0).cast("long").alias("timed_out"),
                F.lit(1).cast("long").alias("queued"),
            )
        )
    return rows.rollup("origin").agg(
        F.sum("visited").alias("visited"),
        F.sum("failed").alias("failed"),
        F.sum("timed_out").alias("timed_out"),
        F.sum("queued").alias("queued"),
    )
