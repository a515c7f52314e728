"""Links between similar texts: distinct texts, exact comparison of pairs, and classes of linked texts.

A text is known by its 64-bit hash, ``node``. Among ten billion distinct texts about three share a
hash with another one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telarana.llm.columns import hidden
from telarana.llm.shingles import shingle_sets
from telarana.session import fresh_dir

#: Links contracted at a time, which bounds the working memory of a task.
RUN_LINKS = 1 << 18


def node_of(text: Column) -> Column:
    """The hash that stands for a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def stored(rows: DataFrame, name: str, clustered: bool = False) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back.

    Rows that are ``clustered`` by ``node`` already are written as buckets, which later joins on
    ``node`` read without a shuffle.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, name)
    writer = rows.write.option("compression", "zstd")
    if not clustered:
        writer.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer.format("parquet").option("path", path).bucketBy(buckets, "node").saveAsTable(table)
    return spark.table(table)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Stored table of the distinct texts with words: ``node``, ``first_id`` (smallest doc_id), ``text``."""
    worded = docs.filter(has_words(F.col("text"))).select(node_of(F.col("text")).alias("node"), "doc_id", "text")
    return stored(worded.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("text").alias("text")), "distinct_texts", clustered=True)


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets of word shingles overlap by ``percent`` or more (Jaccard)."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width), strict=True)
            keep = []
            for left, right in sets:
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")


def _contracted(edges: DataFrame, runs: int) -> DataFrame:
    """Replace the links (node, root) of each run by links to the smallest node they connect."""

    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= RUN_LINKS:
                yield _stars(pa.Table.from_batches(held))
                held, rows = [], 0
        if held:
            yield _stars(pa.Table.from_batches(held))

    return edges.coalesce(runs).mapInArrow(contracted, "node long, root long")


def _stars(edges: pa.Table) -> pa.RecordBatch:
    """Hook the roots of linked nodes to each other, the larger to the smaller, until all links lie within one."""
    nodes, places = np.unique(np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]), return_inverse=True)
    left, right = places.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[left] != root[right]).any():
        ends = root[left[apart]], root[right[apart]]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["node", "root"])


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one root that has none itself."""
    ends = edges.select("node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")).union(edges.select("root", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.max("is_root").alias("is_root"))
    return counts.filter(F.col("roots") + F.col("is_root") > 1).isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """For nodes in ``links`` (a, b) the ``root`` of their component: the smallest node in it, which has no row itself.

    Runs of ``RUN_LINKS`` links are contracted inside the tasks. What several runs leave is joined in
    rounds: each links the larger neighbours of each node, then the smaller ones, to the smallest
    among them. The number of rounds grows with the logarithm of the size.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root")
    while True:
        runs = edges.count() // RUN_LINKS + 1
        edges = stored(_contracted(edges, runs), "components")
        if runs == 1 or _are_stars(edges):
            return edges
        ways = edges.union(edges.select("root", "node")).toDF("node", "other")
        lowest = ways.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = ways.join(lowest, "node").filter("other > node").select(F.col("other").alias("node"), "root")
        lowest = larger.groupBy("node").agg(F.min("root").alias("least_root"))
        joined = larger.join(lowest, "node")
        smaller = joined.select(F.explode(F.array(F.struct("node", F.col("least_root").alias("root")), F.struct(F.col("root").alias("node"), F.col("least_root").alias("root")))).alias("e"))
        edges = stored(smaller.select("e.*").filter("node != root").distinct(), "components")


def link_classes(docs: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """``docs`` with ``class_id``: the smallest doc_id among the rows whose texts are linked with theirs.

    Equal texts are linked. A row without words is linked with nothing and has its own id. A class
    whose ids are all null has none. Further columns of ``texts`` are added too, null for rows
    without words. Columns of ``docs`` with the same names are replaced.
    """
    more = [name for name in texts.columns if name not in ("node", "first_id", "text")]
    rooted = texts.select("node", "first_id", *more).join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    # Stored, so that the join below can split the rows of a text with very many copies.
    classes = stored(rooted.join(smallest, "root").select("node", "class_id", *more), "classes")
    carried, restored = hidden(docs, "class_id", *more)
    rows = docs.select(*carried, F.col("doc_id").alias("own_id"), F.when(has_words(F.col("text")), node_of(F.col("text"))).alias("node"))
    class_id = F.when(F.col("node").isNull(), F.col("own_id")).otherwise(F.col("class_id"))
    return rows.join(classes, "node", "left").select(*restored, class_id.alias("class_id"), *more)
