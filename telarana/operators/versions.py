"""Every version of each captured page, with the time it was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.operators.captures import classify
from telarana.operators.extract import page_records, parse_pages

#: What makes a version: a change of anything else, such as markup, makes none.
COMPARED = ("title", "meta", "content", "headers")


def _digest() -> Column:
    # JSON leaves out NULL fields, so NULL and '' differ.
    return F.sha2(F.to_json(F.struct(*COMPARED)), 256)


def page_versions(captures: DataFrame, root: str) -> DataFrame:
    """Write the versions of all pages to ``root``/versions and read them back.

    A success starts a version if its title, meta tags, content or headings differ from those of the
    success before it. Failures neither start nor end one. Replays of a capture count once, and so do
    successes of one URL at the same time.

    Captures are compared by digest in their order by URL and time, in ranges, so that a page with very
    many captures is spread over several tasks. What a range needs from its neighbours is one row per
    URL and range. Texts are read again only for the captures that start a version.
    """
    spark = captures.sparkSession
    successes = classify(captures).where(F.col("outcome") == "success").select("url", "fetchedAt", "text")
    records = page_records(parse_pages(successes)).withColumnRenamed("lastVisited", "at")
    records.select(F.monotonically_increasing_id().alias("id"), "url", "at", "title", "content", _digest().alias("digest")).write.parquet(f"{root}/pages")
    pages = spark.read.parquet(f"{root}/pages")

    once = pages.groupBy("url", "at").agg(F.min(F.struct("digest", "id")).alias("page")).select("url", "at", "page.*")
    once.repartitionByRange("url", "at").withColumn("range", F.spark_partition_id()).write.parquet(f"{root}/captures")
    seen = spark.read.parquet(f"{root}/captures")

    within = Window.partitionBy("url", "range").orderBy("at")
    ranges = Window.partitionBy("url").orderBy("range")
    last = seen.groupBy("url", "range").agg(F.max(F.struct("at", "digest")).alias("last"))
    last = last.select("url", "range", F.lag("last").over(ranges).alias("carried"))
    before = F.coalesce(F.lag(F.struct("at", "digest")).over(within), F.col("carried"))
    compared = seen.join(last, ["url", "range"]).withColumn("before", before)
    changed = F.col("before").isNull() | (F.col("before.digest") != F.col("digest"))
    compared.where(changed).select("url", "range", "at", "id", F.col("before.at").alias("ended")).write.parquet(f"{root}/starts")
    starts = spark.read.parquet(f"{root}/starts")

    start = F.struct("at", "ended")
    summary = starts.groupBy("url", "range").agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("first"))
    summary = summary.select(
        "url",
        "range",
        F.coalesce(F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(ranges).alias("later"),
    )
    newest = seen.groupBy("url").agg(F.max("at").alias("newest"))
    numbered = (
        starts.join(summary, ["url", "range"])
        .withColumn("version", (F.col("earlier") + F.row_number().over(within)).cast("int"))
        .withColumn("next", F.coalesce(F.lead(start).over(within), F.col("later")))
        .join(newest, "url")
    )
    versions = numbered.select(
        "id",
        "version",
        F.col("at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        F.when(F.col("next").isNull(), F.col("newest")).otherwise(F.col("next.ended")).alias("last_seen"),
    )
    whole = versions.join(pages.select("id", "url", "title", "content"), "id")
    whole.select("url", "version", "valid_from", "valid_to", "last_seen", "title", "content").write.parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/versions")


def pages_as_of(versions: DataFrame, time: Column) -> DataFrame:
    """The version of each page that was current at ``time``. Pages first captured later are left out."""
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
