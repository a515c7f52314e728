"""Reports over the crawl state and the capture log.

Aggregations rely on map-side partial aggregation, so a dominant site or a
large group of identical captures is reduced before it is shuffled.  Large
values (bodies, page texts) are grouped by a SHA-256 digest rather than moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telarana.functions.urls import url_is_root, url_origin
from telarana.operators.captures import classify, newest_captures
from telarana.schemas import FAILURES


def url_parts(*tables: DataFrame) -> DataFrame:
    """Origin and root flag of every distinct URL of the given tables."""
    urls = tables[0].select("url")
    for t in tables[1:]:
        urls = urls.unionByName(t.select("url"))
    return urls.distinct().select("url", url_origin("url").alias("origin"), url_is_root("url").alias("is_root"))


def capture_identity(captures: DataFrame) -> DataFrame:
    """Add ``body_digest``: with the other columns it identifies an exact replay."""
    return captures.withColumn("body_digest", F.sha2(F.col("body"), 256))


IDENTITY = ("url", "status", "charset", "body_digest", "failure", "message", "fetchedAt")


def error_message_counts(errors: DataFrame) -> DataFrame:
    return errors.groupBy("errorType", "message").agg(
        F.count(F.lit(1)).alias("urls"), F.countDistinct(url_origin("url")).alias("origins")
    )


def error_breakdown(errors: DataFrame) -> DataFrame:
    return (
        errors.withColumn("origin", url_origin("url"))
        .groupBy("errorType", "origin")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.min("lastVisited").alias("first_failed"),
            F.max("lastVisited").alias("last_failed"),
        )
    )


def frontier_depth_profile(pending_rows: DataFrame) -> DataFrame:
    return pending_rows.groupBy("depth", "baseDomain").agg(
        F.count(F.lit(1)).alias("urls"), F.countDistinct(url_origin("url")).alias("origins")
    )


def uncaptured_frontier(pending_rows: DataFrame, captures: DataFrame) -> DataFrame:
    return pending_rows.join(captures.select("url"), "url", "left_anti").select(
        "url", "depth", url_origin("url").alias("origin")
    )


def capture_outcome_rates(captures: DataFrame) -> DataFrame:
    newest = classify(newest_captures(captures)).select("url", "outcome")
    return (
        newest.withColumn("origin", url_origin("url"))
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.count_if(F.col("outcome") == "success").alias("success"),
            F.count_if(F.col("outcome") == "error").alias("error"),
            F.count_if(F.col("outcome") == "timeout").alias("timeout"),
        )
        .withColumn("success_rate", (F.col("success") / F.col("urls")).cast("double"))
    )


def charset_report(decoded: DataFrame) -> DataFrame:
    """``decoded`` is ``with_decoded`` over the captures that have a body."""
    return decoded.groupBy("charset").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("decode_error").isNull()).alias("decoded"),
        F.count_if(F.col("decode_error") == "UnicodeDecodeError").alias("undecodable"),
        F.count_if(F.col("decode_error") == "LookupError").alias("unknown"),
    )


def origin_link_graph(links: DataFrame) -> DataFrame:
    return (
        links.select(url_origin("url").alias("src_origin"), url_origin("link").alias("dst_origin"), "url")
        .groupBy("src_origin", "dst_origin")
        .agg(F.count(F.lit(1)).alias("links"), F.countDistinct("url").alias("pages"))
    )


def url_inlinks(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("link").alias("url")).agg(
        F.countDistinct("url").alias("inlinks"), F.count(F.lit(1)).alias("links")
    )


def top_linked_urls(inlinks: DataFrame, k: int = 10) -> DataFrame:
    """Per origin the ``k`` most linked-to URLs; the constant rank bound is
    applied partially before the shuffle (``WindowGroupLimit``)."""
    w = Window.partitionBy("origin").orderBy(F.col("inlinks").desc(), F.col("url"))
    return (
        inlinks.withColumn("origin", url_origin("url"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("origin", "rank", "url", "inlinks")
    )


def duplicate_content_pages(visited: DataFrame) -> DataFrame:
    """Pages whose non-empty content equals another page's.

    Groups are found on a SHA-256 digest of the content with partial
    aggregation (a group of copies never lands whole in one task), then joined
    back to their members.
    """
    pages = visited.where(F.col("content") != "").select(
        "url", F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("len")
    )
    groups = (
        pages.groupBy("digest", "len")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("url").alias("group_first"))
        .where(F.col("group_size") >= 2)
    )
    return pages.join(groups, ["digest", "len"]).select("url", "group_first", "group_size")


def keyword_page_counts(visited: DataFrame) -> DataFrame:
    items = visited.select("url", F.explode("meta.keywords").alias("keyword")).where(F.col("keyword") != "")
    return items.groupBy("keyword").agg(F.countDistinct("url").alias("pages"), F.count(F.lit(1)).alias("uses"))


def capture_freshness(captures: DataFrame) -> DataFrame:
    distinct_rows = capture_identity(captures).select(*IDENTITY).distinct()
    per_url = distinct_rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetchedAt").alias("first"), F.max("fetchedAt").alias("last")
    )
    return (
        per_url.withColumn("origin", url_origin("url"))
        .groupBy("origin")
        .agg(
            F.sum("n").cast("long").alias("captures"),
            F.count(F.lit(1)).alias("urls"),
            F.count_if(F.col("n") > 1).alias("recaptured"),
            F.min("first").alias("first_capture"),
            F.max("last").alias("last_capture"),
        )
    )


def _url_flags(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    """Per URL: rows in the frontier, visited and error tables (one shuffle, no join)."""
    tagged = (
        frontier.select("url", F.lit(1).alias("f"), F.lit(0).alias("v"), F.lit(0).alias("e"))
        .unionByName(visited.select("url", F.lit(0).alias("f"), F.lit(1).alias("v"), F.lit(0).alias("e")))
        .unionByName(errors.select("url", F.lit(0).alias("f"), F.lit(0).alias("v"), F.lit(1).alias("e")))
    )
    return tagged.groupBy("url").agg(F.sum("f").alias("f"), F.sum("v").alias("v"), F.sum("e").alias("e"))


def origin_crawl_report(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    flags = _url_flags(frontier, visited, errors)
    return (
        flags.withColumn("origin", url_origin("url"))
        .groupBy("origin")
        .agg(
            F.sum(F.when((F.col("v") + F.col("e")) == 0, F.col("f")).otherwise(0)).cast("long").alias("pending"),
            F.sum("v").cast("long").alias("visited"),
            F.sum("e").cast("long").alias("failed"),
        )
        .withColumn("known", F.col("visited") > 0)
    )


def site_root_status(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    flags = _url_flags(frontier, visited, errors).withColumn("origin", url_origin("url"))
    root = url_is_root("url")
    per_origin = flags.groupBy("origin").agg(
        F.count_if(root).alias("root_urls"),
        F.count_if(root & (F.col("v") > 0)).alias("visited"),
        F.count_if(root & (F.col("e") > 0)).alias("failed"),
        F.count_if(root & (F.col("f") > 0) & (F.col("v") == 0) & (F.col("e") == 0)).alias("queued"),
    )
    status = (
        F.when(F.col("visited") > 0, "visited")
        .when(F.col("failed") > 0, "failed")
        .when(F.col("queued") > 0, "queued")
        .otherwise("unknown")
    )
    return per_origin.withColumn("status", status)


def _newest_outcomes_for(urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Newest capture (classified) of each URL in ``urls`` that has captures."""
    relevant = captures.join(urls.select("url").distinct(), "url", "left_semi")
    return classify(newest_captures(relevant)).select("url", "outcome", "fetchedAt")


def recrawl_candidates(visited: DataFrame, captures: DataFrame) -> DataFrame:
    newest = _newest_outcomes_for(visited, captures)
    return (
        visited.select("url", "lastVisited")
        .join(newest, "url")
        .where((F.col("outcome") == "success") & (F.col("fetchedAt") > F.col("lastVisited")))
        .select("url", "lastVisited", "fetchedAt")
    )


def recovered_errors(errors: DataFrame, captures: DataFrame) -> DataFrame:
    newest = _newest_outcomes_for(errors, captures)
    return (
        errors.select("url", "errorType")
        .join(newest, "url")
        .where(F.col("outcome") == "success")
        .select("url", "errorType", "fetchedAt")
    )


def broken_links(links: DataFrame, errors: DataFrame) -> DataFrame:
    """Link rows ``(url, position, link)`` whose target failed for good, with
    the stored ``errorType`` and ``message`` of that target.

    An equi-join on the link target; a failed page linked from a third of all
    pages makes one skewed key, which adaptive execution splits on the link
    side.
    """
    failed = errors.select(F.col("url").alias("link"), "errorType", "message")
    return links.join(failed, "link").select("url", "position", "link", "errorType", "message")


def orphan_pages(visited: DataFrame, links: DataFrame) -> DataFrame:
    """Visited pages that no other decoded page links to: ``(url, origin, baseDomain)``.

    Self-links do not count.  The link targets are reduced to distinct strings
    (with partial aggregation) before the anti-join with the visited table.
    """
    inbound = links.where(F.col("link") != F.col("url")).select(F.col("link").alias("url")).distinct()
    return visited.select("url", "baseDomain").join(inbound, "url", "left_anti").select(
        "url", url_origin("url").alias("origin"), "baseDomain"
    )


def capture_problems(captures: DataFrame) -> DataFrame:
    """Every capture row with its first broken rule (NULL when clean)."""
    status, failure, body = F.col("status"), F.col("failure"), F.col("body")
    problem = (
        F.when(status.isNull() & failure.isNull(), "no_outcome")
        .when(status.isNotNull() & failure.isNotNull(), "two_outcomes")
        .when(failure.isNotNull() & ~failure.isin(*FAILURES), "unknown_failure")
        .when(failure.isNotNull() & body.isNotNull(), "body_without_response")
    )
    return captures.withColumn("problem", problem)


def validate_capture_log(checked: DataFrame, *more: str) -> DataFrame:
    """Rows breaking a rule, and the second and later copies of clean rows.

    ``checked`` is ``capture_problems(captures)``.  Copies are counted per exact
    row identity, and ``count - 1`` duplicate rows are emitted.  ``url``,
    ``fetchedAt`` and ``problem`` are followed by the columns ``more`` of the
    captures; of them, a duplicate row has no ``body``, so that the bodies of
    clean rows are not shuffled.
    """
    broken = F.col("problem").isNotNull()
    kept = capture_identity(checked).withColumn("body", F.when(broken, F.col("body")))
    copies = kept.groupBy(*IDENTITY, "body", "problem").agg(F.count(F.lit(1)).alias("copies"))
    reported = F.when(broken, F.col("copies")).otherwise(F.col("copies") - 1)
    problem = F.coalesce("problem", F.lit("duplicate_row"))
    return copies.where(reported > 0).select("url", "fetchedAt", F.explode(F.array_repeat(problem, reported.cast("int"))).alias("problem"), *more)


def clean_captures(checked: DataFrame) -> DataFrame:
    """Distinct rows that break no rule (one row per group of exact copies)."""
    return (
        capture_identity(checked.where(F.col("problem").isNull()))
        .groupBy(*IDENTITY)
        .agg(F.first("body").alias("body"))
        .drop("body_digest")
    )


def validate_crawl_state(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    """(table, url, problem) for every broken invariant of the three tables."""
    flags = _url_flags(frontier, visited, errors)
    queued_done = flags.where((F.col("f") > 0) & ((F.col("v") > 0) | (F.col("e") > 0))).select(
        F.lit("frontier").alias("table"), "url", F.lit("queued_but_finished").alias("problem")
    )
    both = flags.where((F.col("v") > 0) & (F.col("e") > 0))
    visited_and_failed = both.select(F.lit("visited").alias("table"), "url", F.lit("visited_and_failed").alias("problem")).unionByName(
        both.select(F.lit("errors").alias("table"), "url", F.lit("visited_and_failed").alias("problem"))
    )
    dup = (
        flags.where(F.col("f") > 1).select(F.lit("frontier").alias("table"), "url")
        .unionByName(flags.where(F.col("v") > 1).select(F.lit("visited").alias("table"), "url"))
        .unionByName(flags.where(F.col("e") > 1).select(F.lit("errors").alias("table"), "url"))
        .withColumn("problem", F.lit("duplicate_url"))
    )
    rows = (
        frontier.select(F.lit("frontier").alias("table"), "url", "baseDomain", "depth")
        .unionByName(visited.select(F.lit("visited").alias("table"), "url", "baseDomain", F.lit(None).cast("int").alias("depth")))
        .unionByName(errors.select(F.lit("errors").alias("table"), "url", "baseDomain", F.lit(None).cast("int").alias("depth")))
    )
    mismatch = rows.where(F.col("baseDomain").isNull() | (F.col("baseDomain") != url_is_root("url"))).select(
        "table", "url", F.lit("root_flag_mismatch").alias("problem")
    )
    negative = rows.where(F.col("depth") < 0).select("table", "url", F.lit("negative_depth").alias("problem"))
    return queued_done.unionByName(visited_and_failed).unionByName(dup).unionByName(mismatch).unionByName(negative).distinct()


def approx_distinct_links_per_origin(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct link targets per linking site."""
    return links.groupBy(url_origin("url").alias("origin")).agg(
        F.approx_count_distinct("link", rsd).cast("double").alias("links")
    )


def approx_body_size_quantiles(captures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: exact row count and approximate p50/p90/p99 body length.

    ``percentile_approx`` keeps a mergeable summary per group (partial
    aggregation), and returns observed values with rank error ``n / accuracy``.
    """
    sizes = captures.where(F.col("body").isNotNull()).select(
        url_origin("url").alias("origin"), F.octet_length("body").alias("size")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("origin").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "origin",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def origin_fetch_plan(pending: DataFrame, limit: int = 1016, threads: int = 8, task_urls: int = 200) -> DataFrame:
    """How a normal round would spread the requests to each site over its tasks.

    The round takes the first ``limit`` pending URLs by depth and URL, and cuts them into runs for about
    ``threads`` tasks, of at most ``task_urls`` URLs each. Returns ``(origin, pending, selected, tasks,
    largest)``: ``tasks`` hold URLs of the site, and ``largest`` is the most in one.
    """
    chosen = pending.select("url", "depth").orderBy("depth", "url").limit(limit)
    # No more than ``limit`` rows.
    order = Window.orderBy("depth", "url")
    everything = Window.partitionBy()
    size = F.least(F.floor(F.col("n") / F.least(F.lit(threads), F.col("n"))), F.lit(task_urls))
    placed = chosen.withColumns({"place": F.row_number().over(order) - 1, "n": F.count(F.lit(1)).over(everything)})
    per_task = placed.groupBy(url_origin("url").alias("origin"), F.floor(F.col("place") / size).alias("task")).agg(F.count(F.lit(1)).alias("urls"))
    planned = per_task.groupBy("origin").agg(F.sum("urls").alias("selected"), F.count(F.lit(1)).alias("tasks"), F.max("urls").alias("largest"))
    sites = pending.groupBy(url_origin("url").alias("origin")).agg(F.count(F.lit(1)).alias("pending"))
    joined = sites.join(planned, "origin", "left")
    return joined.select("origin", "pending", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("selected", "tasks", "largest")))
