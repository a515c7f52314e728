"""Rank pages by the links that they receive.

A page passes its rank on in equal parts to the pages it links to. A share of all rank, and the rank of
pages without links, is spread evenly over all pages. Ranks are therefore proportional to the solution of
``x(p) = 1 + damping * sum(x(q) / links of q)`` over the pages q linking to p, which needs no figure of all
pages while it is solved. Each round adds the weight of paths that are one link longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telarana.plans.index import BucketedTables

#: Rounds planned as one job. Between jobs the weights are written, so that plans stay short.
ROUNDS_PER_JOB = 4


def page_links_between(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) from one of ``pages`` (url) to another one."""
    targets = links.where(F.col("src") != F.col("dst")).distinct().join(pages.select(F.col("url").alias("dst")), "dst", "left_semi")
    return targets.select("src", "dst")


def page_rank(pages: DataFrame, links: DataFrame, folder: str, damping: float = 0.85, error: float = 5e-4) -> DataFrame:
    """``(url, rank, inlinks)`` for every one of ``pages`` (url, distinct), given ``links`` (src, dst) between them.

    ``links`` must be distinct and lead from one page to another. Ranks sum to 1. Rounds go on until
    what is still missing from any page's weight is less than its part ``error``, judging by the last
    round. Working tables are written below ``folder``. No pages give no rows.
    """
    tables = BucketedTables(pages.sparkSession, f"{folder.rstrip('/')}/links")
    try:
        degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        edges = tables.write(links.join(degrees, "src").select("src", "dst", (F.lit(damping) / F.col("n")).alias("part")), "edges", key="src")
        weights = edges.select(F.col("dst").alias("src")).distinct().select("src", F.lit(1.0).alias("weight"))
        left = 1.0
        # Each round leaves at most this part of the change of the one before.
        while left * damping / (1 - damping) > error:
            for _ in range(ROUNDS_PER_JOB):
                before = weights
                passed = edges.join(weights, "src", "left").select("dst", (F.col("part") * F.coalesce("weight", F.lit(1.0))).alias("passed"))
                weights = passed.groupBy(F.col("dst").alias("src")).agg((F.sum("passed") + 1).alias("weight"))
            both = weights.join(before.withColumnRenamed("weight", "old"), "src")
            weights = both.select("src", "weight", (1 - F.col("old") / F.col("weight")).alias("change")).checkpoint()
            left = weights.agg(F.max("change")).first()[0] or 0.0
            weights = weights.drop("change")
        inlinks = edges.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("inlinks"))
        weighed = pages.select("url").join(weights.join(inlinks, "src").withColumnRenamed("src", "url"), "url", "left")
        weighed = weighed.select("url", F.coalesce("weight", F.lit(1.0)).alias("weight"), F.coalesce("inlinks", F.lit(0)).alias("inlinks")).checkpoint()
    finally:
        tables.drop()
    total = weighed.agg(F.sum("weight")).first()[0] or 1.0
    return weighed.select("url", (F.col("weight") / total).alias("rank"), F.col("inlinks").cast("long").alias("inlinks"))
