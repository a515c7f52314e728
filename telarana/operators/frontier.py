"""Frontier algebra: pending work, mode selections, link filtering, budgets.

All lookups are equi semi- or anti-joins on ``url`` or ``origin``; Spark picks
broadcast or sort-merge from measured sizes (adaptive execution), and splits a
skewed origin partition when one site dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telarana.functions.urls import url_is_root, url_origin


def completed_urls(visited: DataFrame, errors: DataFrame) -> DataFrame:
    """Distinct URLs that are visited or failed."""
    return visited.select("url").unionByName(errors.select("url")).distinct()


def known_urls(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    """Every URL present in any of the three state tables (may repeat)."""
    return frontier.select("url").unionByName(visited.select("url")).unionByName(errors.select("url"))


def dequeue_done(frontier: DataFrame, done: DataFrame) -> DataFrame:
    """Frontier rows whose URL is not in ``done(url)``; timed-out URLs, never
    finished, stay queued."""
    return frontier.join(done.select("url"), "url", "left_anti")


def pending(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    """Frontier rows whose URL is neither visited nor failed (url, depth, baseDomain)."""
    return dequeue_done(frontier.select("url", "depth", "baseDomain"), completed_urls(visited, errors))


def scan_frontier(frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    """Pending crawl work projected to ``(url, depth)``."""
    return pending(frontier, visited, errors).select("url", "depth")


def select_explore(pending_rows: DataFrame) -> DataFrame:
    """Explore mode: every pending site root."""
    return pending_rows.where(F.col("baseDomain")).select("url", "depth")


def known_origins(visited: DataFrame) -> DataFrame:
    """Origins with at least one visited page (errors do not count)."""
    return visited.select(url_origin("url").alias("origin")).distinct()


def select_in_depth(pending_rows: DataFrame, visited: DataFrame) -> DataFrame:
    """In-depth mode: pending non-root URLs whose origin is known."""
    return (
        pending_rows.where(~F.col("baseDomain"))
        .withColumn("origin", url_origin("url"))
        .join(known_origins(visited), "origin", "left_semi")
        .select("url", "depth")
    )


def select_normal(pending_rows: DataFrame, limit: int | None) -> DataFrame:
    """Normal mode: at most ``limit`` pending URLs, shallowest first, then by URL.

    A global top-k (``TakeOrderedAndProject``): each partition keeps its own
    best ``limit`` rows, so only ``limit`` rows per partition are moved.
    ``limit=None`` selects every pending URL (no sort is needed then).
    """
    if limit is None:
        return pending_rows.select("url", "depth")
    return pending_rows.select("url", "depth").orderBy("depth", "url").limit(limit)


def anti_join_small(small: DataFrame, big: DataFrame) -> DataFrame:
    """Rows of ``small`` whose ``url`` is not in ``big``.

    An anti-join can only broadcast its right side, here the big one.  So the
    big side is first reduced to the keys of ``small`` with a semi-join, whose
    small right side can be broadcast: the big side is then scanned but not
    shuffled.  Use it where ``small`` is read from written files, so Spark
    knows its size when it plans; otherwise both joins are sort-merge joins.
    """
    hits = big.select("url").join(small.select("url"), "url", "left_semi")
    return small.join(hits, "url", "left_anti")


def unseen_links(link_targets: DataFrame, frontier: DataFrame, visited: DataFrame, errors: DataFrame) -> DataFrame:
    """Distinct link targets (column ``url``) that no state table holds."""
    return link_targets.select("url").distinct().join(known_urls(frontier, visited, errors), "url", "left_anti")


def depth_gate(edges: DataFrame, max_depth: int) -> DataFrame:
    """Edges ``(parent_depth, url)`` whose parent may still yield links
    (``parent_depth + 1 <= max_depth``), as ``(url, depth)`` one level deeper."""
    return edges.where(F.col("parent_depth") + 1 <= max_depth).select(
        "url", (F.col("parent_depth") + 1).cast("int").alias("depth")
    )


def unique_urls(rows: DataFrame) -> DataFrame:
    """One ``(url, depth)`` row per URL, at its smallest depth.  The partial
    aggregation collapses repeats of a hot URL before the shuffle."""
    return rows.groupBy("url").agg(F.min("depth").cast("int").alias("depth"))


def link_rows(edges: DataFrame, frontier: DataFrame, visited: DataFrame, errors: DataFrame, max_depth: int) -> DataFrame:
    """New frontier rows from ``edges(parent_depth, url)``.

    Parents at depth ``d`` yield links only when ``d + 1 <= max_depth``;
    targets already in a state table are dropped; each remaining target is
    queued once at the smallest ``d + 1``.  A crawl level's edges come from
    its written results, so the state is only scanned when they are few.
    """
    fresh = unique_urls(depth_gate(edges, max_depth))
    return anti_join_small(fresh, known_urls(frontier, visited, errors)).select(
        "url", "depth", url_is_root("url").alias("baseDomain")
    )


def known_origin_links(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Link rows (url, position, link) whose target origin has a visited page."""
    return (
        links.withColumn("origin", url_origin("link"))
        .join(known_origins(visited), "origin", "left_semi")
        .select("url", "position", "link")
    )


def new_origin_links(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Distinct link targets whose origin has no visited page, with that origin."""
    return (
        links.select(F.col("link").alias("url"))
        .distinct()
        .withColumn("origin", url_origin("url"))
        .join(known_origins(visited), "origin", "left_anti")
        .select("url", "origin")
    )


def crawl_budget(candidates: DataFrame, budget: int, used: DataFrame | None = None) -> DataFrame:
    """Per origin, the candidates a run may still fetch within ``budget``.

    Candidates are ranked per origin by ``(depth, url)``.  The constant rank
    bound lets Spark insert a partial ``WindowGroupLimit`` before the shuffle,
    so a hot origin moves at most ``budget`` rows per input partition.  When
    ``used(origin, used)`` is given, an origin keeps only ``budget - used``.
    """
    ranked = (
        candidates.withColumn("origin", url_origin("url"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("origin").orderBy("depth", "url")).cast("int"))
        .where(F.col("rank") <= budget)
    )
    if used is not None:
        ranked = ranked.join(used, "origin", "left").where(
            F.col("rank") <= F.lit(budget) - F.coalesce(F.col("used"), F.lit(0))
        ).drop("used")
    return ranked
