"""Jobs over a folder of crawl tables: each takes ``(spark, folder)`` and
returns a DataFrame.

``folder`` holds ``seed_list``, ``capture_log``, ``crawl_frontier``,
``visited_pages``, ``crawl_errors`` and ``search_requests`` as Parquet.  Jobs
that must persist something (page tables, postings, crawl batches,
quarantines) write under a new folder inside the session's checkpoint root
and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telarana import schemas
from telarana.functions.html import parse_html
from telarana.functions.urls import url_is_root
from telarana.operators import captures as cap
from telarana.operators import extract, frontier, link_rank, reports, search, snippets, versions
from telarana.plans import crawl as crawls
from telarana.plans import state
from telarana.plans.campaign import run_campaign, write_stats
from telarana.plans.index import BucketedTables, indexed_recorded_fetcher
from telarana.plans.merge import merge_states, state_records
from telarana.plans.refresh import refresh_pages
from telarana.plans.state import CrawlStore, crawl_output
from telarana.session import fresh_dir
from telarana.sources.http import fetch_urls as _fetch_live
from telarana.sources.http import live_fetcher
from telarana.sources.tables import read_seed_lines, read_table, table_path
from telarana.sources.web import RecordedWeb, answer_recorded

# ----------------------------------------------------------------- inputs


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _state(spark: SparkSession, folder: str):
    return _t(spark, folder, "crawl_frontier"), _t(spark, folder, "visited_pages"), _t(spark, folder, "crawl_errors")


def _pending(spark: SparkSession, folder: str) -> DataFrame:
    return frontier.pending(*_state(spark, folder))


def capture_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenised pages: the newest successful capture of each URL."""
    return extract.parse_pages(cap.successful_pages(_t(spark, folder, "capture_log")))


def _all_links(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_links(capture_pages(spark, folder), all_links=True)


# ------------------------------------------------------------- extraction


def decode_body(spark, folder):
    return cap.decode_body(_t(spark, folder, "capture_log"))


def page_title(spark, folder):
    return extract.page_title(capture_pages(spark, folder))


def page_headings(spark, folder):
    return extract.page_headings(capture_pages(spark, folder))


def page_content(spark, folder):
    return extract.page_content(capture_pages(spark, folder))


def page_meta(spark, folder):
    return extract.page_meta(capture_pages(spark, folder))


def page_links(spark, folder):
    return extract.page_links(capture_pages(spark, folder), all_links=False)


def keyword_items(spark, folder):
    return extract.keyword_items(_t(spark, folder, "visited_pages"))


def url_parts(spark, folder):
    return reports.url_parts(*_state(spark, folder), _t(spark, folder, "capture_log"))


def route_outcomes(spark, folder):
    return cap.route_outcomes(_t(spark, folder, "capture_log"))


def extract_capture_pages(spark, folder):
    """Page records of every URL whose newest capture succeeded.

    The newest captures are classified and tokenised in one pass and written
    once; the page table and the error records are then both derived from that
    written result.
    """
    out = fresh_dir(spark, "extract_capture_pages")
    classified = cap.classify(cap.newest_captures(_t(spark, folder, "capture_log")))
    results = classified.select(
        "url",
        "outcome",
        "errorType",
        "errorMessage",
        "fetchedAt",
        parse_html(F.when(F.col("outcome") == "success", F.col("text"))).alias("parsed"),
    )
    results.write.mode("overwrite").parquet(f"{out}/results")
    results = spark.read.parquet(f"{out}/results")
    extract.page_records(results.where(F.col("outcome") == "success")).write.mode("overwrite").parquet(f"{out}/visited")
    cap.error_records(results).write.mode("overwrite").parquet(f"{out}/errors")
    return spark.read.schema(schemas.VISITED).parquet(f"{out}/visited")


def page_versions(spark, folder):
    """Every version of each captured page, with the time it was current."""
    return versions.page_versions(_t(spark, folder, "capture_log"), fresh_dir(spark, "page_versions"))


# --------------------------------------------------------------- frontier


def scan_frontier(spark, folder):
    return frontier.scan_frontier(*_state(spark, folder))


def fetch_recorded(spark, folder):
    return cap.fetch_recorded(scan_frontier(spark, folder), _t(spark, folder, "capture_log"))


def fetch_urls(spark, folder, timeout: float = 3.0, per_site: int = 4):
    """Fetch every pending frontier URL over HTTP into the responses table."""
    return _fetch_live(scan_frontier(spark, folder), timeout=timeout, per_site=per_site)


def select_explore(spark, folder):
    return frontier.select_explore(_pending(spark, folder))


def select_in_depth(spark, folder):
    return frontier.select_in_depth(_pending(spark, folder), _t(spark, folder, "visited_pages"))


def select_normal(spark, folder, limit: int = 1016):
    return frontier.select_normal(_pending(spark, folder), limit)


def unseen_links(spark, folder):
    targets = _all_links(spark, folder).select(F.col("link").alias("url"))
    return frontier.unseen_links(targets, *_state(spark, folder))


def _candidate_rows(spark, folder, max_depth: int = 1, all_links: bool = False) -> DataFrame:
    """Link targets of decoded pages within the depth bound, one row per URL at
    its smallest parent depth + 1; not yet checked against the state."""
    fr = _t(spark, folder, "crawl_frontier")
    pages = capture_pages(spark, folder)
    parents = pages.join(fr.select("url", "depth"), "url", "left").withColumn(
        "parent_depth", F.coalesce(F.col("depth"), F.lit(0))
    )
    edges = extract.explode_items(parents, ["parent_depth"], extract.kept_links(all_links), "url")
    fresh = frontier.unique_urls(frontier.depth_gate(edges, max_depth))
    return fresh.select("url", "depth", url_is_root("url").alias("baseDomain"))


def link_rows(spark, folder):
    """New frontier rows, appended to a frontier batch (nothing when empty)."""
    store = _store(spark, folder, "link_rows")
    if state.enqueue_links(store, _candidate_rows(spark, folder), 0) == 0:
        return spark.createDataFrame([], schemas.FRONTIER)
    store.commit(0, {"step": "link_rows"})
    return store.read_batches("frontier", only=0).select("url", "depth", "baseDomain")


def known_origins(spark, folder):
    return frontier.known_origins(_t(spark, folder, "visited_pages"))


def known_origin_links(spark, folder):
    return frontier.known_origin_links(_all_links(spark, folder), _t(spark, folder, "visited_pages"))


def new_origin_links(spark, folder):
    return frontier.new_origin_links(_all_links(spark, folder), _t(spark, folder, "visited_pages"))


def completed_urls(spark, folder):
    return frontier.completed_urls(_t(spark, folder, "visited_pages"), _t(spark, folder, "crawl_errors"))


def crawl_budget(spark, folder, budget: int = 200):
    return frontier.crawl_budget(scan_frontier(spark, folder), budget).select("url", "origin", "depth", "rank")


# ----------------------------------------------------------------- reports


def error_message_counts(spark, folder):
    return reports.error_message_counts(_t(spark, folder, "crawl_errors"))


def error_breakdown(spark, folder):
    return reports.error_breakdown(_t(spark, folder, "crawl_errors"))


def frontier_depth_profile(spark, folder):
    return reports.frontier_depth_profile(_pending(spark, folder))


def uncaptured_frontier(spark, folder):
    return reports.uncaptured_frontier(_pending(spark, folder), _t(spark, folder, "capture_log"))


def capture_outcome_rates(spark, folder):
    return reports.capture_outcome_rates(_t(spark, folder, "capture_log"))


def charset_report(spark, folder):
    captures = _t(spark, folder, "capture_log").where(F.col("body").isNotNull())
    return reports.charset_report(cap.with_decoded(captures))


def origin_link_graph(spark, folder):
    return reports.origin_link_graph(_all_links(spark, folder))


def url_inlinks(spark, folder):
    return reports.url_inlinks(_all_links(spark, folder))


def top_linked_urls(spark, folder):
    return reports.top_linked_urls(url_inlinks(spark, folder))


def duplicate_content_pages(spark, folder):
    return reports.duplicate_content_pages(_t(spark, folder, "visited_pages"))


def keyword_page_counts(spark, folder):
    return reports.keyword_page_counts(_t(spark, folder, "visited_pages"))


def capture_freshness(spark, folder):
    return reports.capture_freshness(_t(spark, folder, "capture_log"))


def origin_crawl_report(spark, folder):
    return reports.origin_crawl_report(*_state(spark, folder))


def site_root_status(spark, folder):
    return reports.site_root_status(*_state(spark, folder))


def recrawl_candidates(spark, folder):
    return reports.recrawl_candidates(_t(spark, folder, "visited_pages"), _t(spark, folder, "capture_log"))


def recovered_errors(spark, folder):
    return reports.recovered_errors(_t(spark, folder, "crawl_errors"), _t(spark, folder, "capture_log"))


def broken_links(spark, folder):
    """Links of decoded pages that point at URLs stored as failed."""
    return reports.broken_links(_all_links(spark, folder), _t(spark, folder, "crawl_errors"))


def orphan_pages(spark, folder):
    """Visited pages without an inbound link from another decoded page."""
    return reports.orphan_pages(_t(spark, folder, "visited_pages"), _all_links(spark, folder))


def validate_capture_log(spark, folder):
    """Problem rows; writes the quarantine and the clean capture table."""
    out = fresh_dir(spark, "validate_capture_log")
    checked = reports.capture_problems(_t(spark, folder, "capture_log"))
    # Stored, because the quarantine and the result both need these few rows of the log.
    reports.validate_capture_log(checked, "status", "charset", "body", "failure", "message").write.parquet(f"{out}/problems")
    found = spark.read.parquet(f"{out}/problems")
    found.where(F.col("problem") != "duplicate_row").select(*checked.columns).write.mode("overwrite").parquet(f"{out}/quarantine")
    reports.clean_captures(checked).write.mode("overwrite").parquet(f"{out}/clean")
    return found.select("url", "fetchedAt", "problem")


def validate_crawl_state(spark, folder):
    """Broken invariants; writes them, the full rows that break them, and a repaired frontier.

    The repaired frontier keeps every unfinished URL; a negative depth becomes 0."""
    out = fresh_dir(spark, "validate_crawl_state")
    fr, vi, er = _state(spark, folder)
    problems = reports.validate_crawl_state(fr, vi, er)
    problems.write.mode("overwrite").parquet(f"{out}/quarantine")
    found = spark.read.parquet(f"{out}/quarantine")
    for table, rows in (("frontier", fr), ("visited", vi), ("errors", er)):
        broken = found.where(F.col("table") == table).groupBy("url").agg(F.collect_set("problem").alias("problems"))
        rows.join(broken, "url").write.parquet(f"{out}/quarantined_{table}")
    fixed = frontier.pending(fr, vi, er).select("url", F.greatest("depth", F.lit(0)).alias("depth"), url_is_root("url").alias("baseDomain"))
    fixed.groupBy("url").agg(F.min("depth").alias("depth"), F.first("baseDomain").alias("baseDomain")).write.mode(
        "overwrite"
    ).parquet(f"{out}/frontier")
    return spark.read.parquet(f"{out}/quarantine")


def approx_distinct_links_per_origin(spark, folder):
    links = extract.page_links(
        extract.parse_pages(
            cap.classify(_t(spark, folder, "capture_log"))
            .where(F.col("outcome") == "success")
            .select("url", "text")
        ),
        all_links=True,
    )
    return reports.approx_distinct_links_per_origin(links)


def approx_body_size_quantiles(spark, folder):
    return reports.approx_body_size_quantiles(_t(spark, folder, "capture_log"))


# ------------------------------------------------------------------ search


def _write_postings(spark, visited: DataFrame, name: str) -> DataFrame:
    out = fresh_dir(spark, name)
    search.build_search_index(visited).write.mode("overwrite").parquet(f"{out}/postings")
    return spark.read.schema(schemas.POSTINGS).parquet(f"{out}/postings")


def build_search_index(spark, folder):
    return _write_postings(spark, _t(spark, folder, "visited_pages"), "build_search_index")


def _postings(spark, folder) -> DataFrame:
    return search.build_search_index(_t(spark, folder, "visited_pages"))


def query_terms(spark, folder):
    return search.query_terms(_t(spark, folder, "search_requests"))


def _asked_postings(spark, folder, requests):
    """Postings of the terms that the requests ask for, those of a page together.

    Texts are smaller than their postings, so the pages are dealt out before they are cut into words.
    """
    return search.build_search_index(_t(spark, folder, "visited_pages").repartition("url"), search.query_terms(requests))


def search_top_k(spark, folder, k: int = 10):
    requests = _t(spark, folder, "search_requests")
    return search.search_top_k(requests, _asked_postings(spark, folder, requests), k)


def search_snippets(spark, folder, k: int = 10, words: int = 30):
    """The best pages per query, each with its title and the passage that fits the query best."""
    requests = _t(spark, folder, "search_requests")
    return snippets.search_snippets(requests, _asked_postings(spark, folder, requests), _t(spark, folder, "visited_pages"), k, words)


def search_hit_counts(spark, folder):
    requests = _t(spark, folder, "search_requests")
    return search.search_hit_counts(requests, _asked_postings(spark, folder, requests))


def term_document_frequency(spark, folder):
    return search.term_document_frequency(_postings(spark, folder))


# ------------------------------------------------------------------ crawls


def _store(spark, folder, name: str, state_dir: str | None = None) -> CrawlStore:
    """A crawl state that starts from the folder's tables, in ``state_dir`` or a new folder."""
    return CrawlStore(
        spark,
        state_dir or fresh_dir(spark, name),
        base={
            "frontier": table_path(folder, "crawl_frontier"),
            "visited": table_path(folder, "visited_pages"),
            "errors": table_path(folder, "crawl_errors"),
        },
    )


def _recorded_crawl(store: CrawlStore, captures: DataFrame, run) -> crawls.CrawlRun:
    """Run ``run(fetch)`` with a fetcher over recorded captures whose newest
    capture per URL is bucketed once for all levels of the run."""
    tables = BucketedTables(store.spark, f"{store.root}/_index/captures-{uuid.uuid4().hex[:8]}")
    try:
        return run(indexed_recorded_fetcher(captures, tables))
    finally:
        tables.drop()


def run_crawl(spark, folder, settings: crawls.CrawlSettings, name: str, state_dir: str | None = None) -> crawls.CrawlRun:
    """One crawl over recorded captures. Called again with the same ``state_dir``, it continues after a stop."""
    store = _store(spark, folder, name, state_dir)
    captures = _t(spark, folder, "capture_log")
    if crawls.resolve_settings(settings).recursive:
        return _recorded_crawl(store, captures, lambda fetch: crawls.crawl(store, fetch, settings, run=name))
    return crawls.crawl(store, crawls.recorded_fetcher(captures), settings, run=name)


def crawl_live_fetch(spark, folder, timeout: float = 3.0, per_site: int = 4):
    """One normal-mode round whose selection is fetched from live web servers."""
    store = _store(spark, folder, "crawl_live_fetch")
    fetch = live_fetcher(timeout=timeout, per_site=per_site)
    return crawls.crawl(store, fetch, crawls.CrawlSettings(mode="normal")).output()


def _recorded(spark, folder, name: str):
    return _store(spark, folder, name), crawls.recorded_fetcher(_t(spark, folder, "capture_log"))


def crawl_round_normal(spark, folder):
    return crawls.crawl_round(*_recorded(spark, folder, "crawl_round_normal"), mode="normal").output()


def crawl_round_explore(spark, folder):
    return crawls.crawl_round(*_recorded(spark, folder, "crawl_round_explore"), mode="explore").output()


def crawl_recursive(spark, folder, state_dir: str | None = None):
    """Recursive crawl from a normal selection. A restart with the same ``state_dir`` continues it."""
    return run_crawl(spark, folder, crawls.CrawlSettings(mode="normal", recursive=True), "crawl_recursive", state_dir).output()


def crawl_in_depth(spark, folder, state_dir: str | None = None):
    """Recursive crawl of known sites. A restart with the same ``state_dir`` continues it."""
    return run_crawl(spark, folder, crawls.CrawlSettings(mode="in-depth"), "crawl_in_depth", state_dir).output()


def crawl_campaign(spark, folder, state_dir: str | None = None):
    """Reseed a used store, then explore, crawl in depth and crawl normally, each from the state before it.

    A restart with the same ``state_dir`` continues a stopped campaign.
    """
    store = _store(spark, folder, "crawl_campaign", state_dir)
    seeds = read_seed_lines(spark, table_path(folder, "seed_list"))
    done = _recorded_crawl(store, _t(spark, folder, "capture_log"), lambda fetch: run_campaign(spark, seeds, store.root, fetch))
    return done.output()


def crawl_stats(spark, folder):
    run = run_crawl(spark, folder, crawls.CrawlSettings(mode="normal"), "crawl_stats")
    return crawls.crawl_stats(run.store, run)


def crawl_command(
    spark,
    folder,
    mode: str = "normal",
    initialize: bool = False,
    recursive: bool = False,
    all_links: bool = False,
    limit: int = 1016,
    max_depth: int = 1,
    budget: int = 200,
    state_dir: str | None = None,
):
    """The crawler's single entry point: initialise, or one crawl by mode.

    The counters of a crawl per site and in total are stored beside its state, below ``_stats``.
    """
    settings = crawls.CrawlSettings(mode, limit, max_depth, budget, all_links, recursive)
    settings.validate()
    if initialize:
        store = crawls.initialize_crawl(spark, read_seed_lines(spark, table_path(folder, "seed_list")), state_dir or fresh_dir(spark, "crawl_command"))
        return crawl_output(*store.state())
    run = run_crawl(spark, folder, settings, "crawl_command", state_dir)
    write_stats(run.store, run, "crawl_command")
    return run.output()


def initialize_crawl(spark, folder):
    store = crawls.initialize_crawl(
        spark, read_seed_lines(spark, table_path(folder, "seed_list")), fresh_dir(spark, "initialize_crawl")
    )
    return store.read("frontier")


def append_page_records(spark, folder):
    """Visited table plus new page records for URLs not stored yet."""
    store = CrawlStore(spark, fresh_dir(spark, "append_page_records"), base={"visited": table_path(folder, "visited_pages")})
    state.append_visited(store, extract_capture_pages(spark, folder), 0)
    store.commit(0, {"step": "append_page_records"})
    return _with_source(store, "visited", ["url", "lastVisited"])


def append_error_records(spark, folder):
    """Error table plus records of URLs whose newest capture failed."""
    store = CrawlStore(
        spark,
        fresh_dir(spark, "append_error_records"),
        base={"errors": table_path(folder, "crawl_errors"), "visited": table_path(folder, "visited_pages")},
    )
    classified = cap.classify(cap.newest_captures(_t(spark, folder, "capture_log")))
    state.append_errors(store, cap.error_records(classified), 0)
    store.commit(0, {"step": "append_error_records"})
    return _with_source(store, "errors", ["url", "errorType", "lastVisited"])


def enqueue_links(spark, folder):
    """Frontier plus new link rows; an empty batch writes nothing."""
    store = _store(spark, folder, "enqueue_links")
    state.enqueue_links(store, _candidate_rows(spark, folder), 0)
    store.commit(0, {"step": "enqueue_links"})
    return _with_source(store, "frontier", ["url", "depth", "baseDomain"])


def _with_source(store: CrawlStore, table: str, columns: list[str]) -> DataFrame:
    base = store._base(table).select(*columns, F.lit("stored").alias("source"))
    added = store.read_batches(table)
    if added is None:
        return base
    return base.unionByName(added.select(*columns, F.lit("new").alias("source")))


def _crawl_seeds(spark, folder, root: str) -> CrawlStore:
    """A new store at ``root``, filled by a recursive crawl from the seed file."""
    store = crawls.initialize_crawl(spark, read_seed_lines(spark, table_path(folder, "seed_list")), root, run="seeds")
    settings = crawls.CrawlSettings(mode="normal", limit=None, max_depth=1, budget=None, all_links=False, recursive=True)
    _recorded_crawl(store, _t(spark, folder, "capture_log"), lambda fetch: crawls.crawl(store, fetch, settings, run="crawl"))
    return store


def seed_to_index(spark, folder, state_dir: str | None = None):
    """Seed file -> fresh recursive crawl over recorded captures -> postings.

    A restart with the same ``state_dir`` continues after a stop.
    """
    root = state_dir or fresh_dir(spark, "seed_to_index")
    store = _crawl_seeds(spark, folder, f"{root}/state")
    search.build_search_index(store.read("visited")).write.mode("overwrite").parquet(f"{root}/postings")
    return spark.read.schema(schemas.POSTINGS).parquet(f"{root}/postings")


def merge_crawl_stores(spark, folder):
    """Merge the stored crawl with a new one from the seed file. Both stay as they are."""
    root = fresh_dir(spark, "merge_crawl_stores")
    seeded = _crawl_seeds(spark, folder, f"{root}/seeded")
    merged = merge_states(CrawlStore(spark, f"{root}/merged"), [_state(spark, folder), seeded.state()])
    return state_records(merged).select("url", "state", "depth", "title", "errorType", "lastVisited")


def seed_reachability(spark, folder, max_hops: int = 3, all_links: bool = False):
    """Breadth-first hop distance from the seeds over the recorded link graph.

    The successful pages are written once and give both the edge list and
    the captured flag.  The edge list is written once, bucketed by source, so
    each hop joins the newly reached URLs with it without shuffling the edges;
    each hop removes URLs already reached and is written, so lineage never
    grows with the number of hops.
    """
    root = fresh_dir(spark, "seed_reachability")
    seeds = crawls.seed_frontier(read_seed_lines(spark, table_path(folder, "seed_list"))).select("url")
    cap.successful_pages(_t(spark, folder, "capture_log")).select("url", "text").write.mode("overwrite").parquet(f"{root}/pages")
    pages = spark.read.parquet(f"{root}/pages")
    parsed = extract.parse_pages(pages)
    edges = extract.explode_items(parsed, [F.col("url").alias("src")], extract.kept_links(all_links), "url").distinct()
    tables = BucketedTables(spark, f"{root}/index")
    try:
        edges = tables.write(edges, "edges", key="src")
        seeds.select("url", F.lit(0).alias("hops")).write.mode("overwrite").parquet(f"{root}/reached/hops=0")
        hop = 0
        while hop < max_hops:
            reached = spark.read.parquet(f"{root}/reached")
            newest = reached.where(F.col("hops") == hop).select(F.col("url").alias("src"))
            nxt = (
                newest.join(edges, "src")
                .select("url")
                .distinct()
                .join(reached.select("url"), "url", "left_anti")
            )
            nxt.write.mode("overwrite").parquet(f"{root}/reached/hops={hop + 1}")
            hop += 1
            if spark.read.parquet(f"{root}/reached/hops={hop}").isEmpty():
                break
    finally:
        tables.drop()
    reached = spark.read.parquet(f"{root}/reached")
    ok = pages.select("url", F.lit(True).alias("captured"))
    return reached.join(ok, "url", "left").select(
        "url", F.col("hops").cast("int").alias("hops"), F.coalesce(F.col("captured"), F.lit(False)).alias("captured")
    )



def page_rank(spark, folder):
    """Rank the captured pages by the links they receive from each other."""
    root = fresh_dir(spark, "page_rank")
    # Pages are tokenised once, for both the list of pages and the links.
    parsed = extract.parse_pages(cap.successful_pages(_t(spark, folder, "capture_log")))
    parsed.select("url", F.col("parsed.links").alias("links")).write.parquet(f"{root}/pages")
    pages = spark.read.parquet(f"{root}/pages")
    links = pages.select(F.col("url").alias("src"), F.explode("links").alias("dst"))
    return link_rank.page_rank(pages.select("url"), link_rank.page_links_between(links, pages), root)


def origin_fetch_plan(spark, folder):
    """Per site, how many URLs the next normal round requests, and in how many of its tasks."""
    return reports.origin_fetch_plan(_pending(spark, folder))


def crawl_live_in_depth(spark, folder, state_dir: str | None = None, fetch: crawls.Fetcher | None = None):
    """Crawl known sites in depth with live requests, and list every URL requested with its level and outcome.

    Requests are answered from the folder's recorded web addresses; give ``live_fetcher()`` as ``fetch`` to
    send them. A restart with the same ``state_dir`` continues a stopped crawl.
    """
    store = _store(spark, folder, "crawl_live_in_depth", state_dir)
    fetch = fetch or RecordedWeb(_t(spark, folder, "web_responses"))
    run = crawls.crawl(store, fetch, crawls.CrawlSettings(mode="in-depth"), run="crawl_live_in_depth")
    requested = store.read_results(run.batches[0], run.batches[-1] + 1)
    if requested is None:
        return spark.createDataFrame([], "url string, level int, outcome string")
    return requested.select("url", (F.col("batch") - run.batches[0]).cast("int").alias("level"), "outcome")


def refresh_visited_pages(spark, folder):
    """Fetch the stored pages again, from recorded web addresses, and store those that changed since their visit."""
    visited = _t(spark, folder, "visited_pages")
    answers = answer_recorded(visited.select("url"), _t(spark, folder, "web_responses"))
    refreshed = refresh_pages(visited, answers, f"{fresh_dir(spark, 'refresh_visited_pages')}/visited")
    return refreshed.select("url", "result", "title", "content")
