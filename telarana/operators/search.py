"""Field-weighted Spanish text index and ranked search over visited pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telarana.functions.analysis import analyse
from telarana.session import fresh_dir

# Indexed fields and their weights: title 10, each meta keyword 5, each h1
# heading 3, each h2 heading 2, body content 1.
FIELD_WEIGHTS = {"title": 10, "meta.keywords": 5, "headers.h1": 3, "headers.h2": 2, "content": 1}

#: Pages and term sets that one task scores at a time, about. They bound its memory.
BLOCK_PAGES = 1 << 14
BLOCK_KEYS = 1 << 16


def _weighted_texts() -> F.Column:
    def each(path: str, weight: int):
        items = F.coalesce(F.col(path), F.array().cast("array<string>"))
        return F.transform(items, lambda t: F.struct(F.lit(weight).alias("w"), t.alias("t")))

    def single(path: str, weight: int):
        return F.array(F.struct(F.lit(weight).alias("w"), F.col(path).alias("t")))

    parts = []
    for path, weight in FIELD_WEIGHTS.items():
        parts.append(single(path, weight) if path in ("title", "content") else each(path, weight))
    return F.flatten(F.array(*parts))


def build_search_index(visited: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings ``(term, url, score)``: score sums the field weight over every
    occurrence of the term in the page.  With ``terms``, a table with a column
    ``term``, only theirs: other words are dropped before they are shuffled.

    Each page's terms are combined map-side by the partial aggregation, so the
    shuffle moves one row per distinct (term, page).
    """
    words = visited.select("url", F.explode(_weighted_texts()).alias("f")).select(
        "url", F.col("f.w").alias("w"), F.explode(analyse(F.col("f.t"))).alias("term")
    )
    if terms is not None:
        words = words.join(terms.select("term").distinct(), "term", "left_semi")
    return words.groupBy("term", "url").agg(F.sum("w").cast("long").alias("score"))


def query_terms(requests: DataFrame) -> DataFrame:
    """Distinct analysed terms per query, with the 1-based place of each term's
    first occurrence in the analysed term sequence."""
    return (
        requests.select("query_id", F.posexplode(analyse(F.col("query"))).alias("pos", "term"))
        .groupBy("query_id", "term")
        .agg(F.min("pos").alias("pos"))
        .select("query_id", (F.col("pos") + 1).cast("int").alias("position"), "term")
    )


def query_keys(requests: DataFrame) -> DataFrame:
    """``(query_id, key)`` where ``key`` is the sorted distinct term set."""
    return requests.select("query_id", F.array_sort(F.array_distinct(analyse(F.col("query")))).alias("key"))


def _best_of_block(k: int):
    """Score every page of a block for every term set of a block, and keep the ``k`` best pages per term set."""

    def score(pages: pa.Table, keys: pa.Table) -> pa.Table:
        # Pages in URL order, so that of two equal scores the smaller page number wins.
        pages = pages.select(["url", "terms", "scores"]).sort_by("url")
        urls, held, asked = (column.combine_chunks() for column in (pages["url"], pages["terms"], keys["key"]))
        terms = held.flatten().dictionary_encode()
        codes = terms.indices.to_numpy()
        by_term = np.argsort(codes, kind="stable")
        page = pc.list_parent_indices(held).to_numpy()[by_term]
        weight = pages["scores"].combine_chunks().flatten().to_numpy()[by_term]
        starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(terms.dictionary)))])
        wanted = pc.fill_null(pc.index_in(asked.flatten(), value_set=terms.dictionary), -1).to_numpy()
        ends = np.cumsum(pc.list_value_length(asked).to_numpy())
        found, hits, best, scores = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, own in enumerate(np.split(wanted, ends[:-1]) if len(ends) else []):
            spans = [slice(starts[code], starts[code + 1]) for code in own if code >= 0]
            if not spans:
                continue
            totals = np.bincount(np.concatenate([page[span] for span in spans]), np.concatenate([weight[span] for span in spans]))
            matching = np.flatnonzero(totals)
            order = matching - totals[matching].astype(np.int64) * len(urls)
            first = matching[np.argpartition(order, k - 1)[:k] if len(order) > k else slice(None)]
            found.append(key)
            hits.append(len(matching))
            best.append(first)
            scores.append(totals[first].astype(np.int64))
        offsets = np.cumsum([len(part) for part in best]).astype(np.int32)
        listed = pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), urls.take(pa.array(np.concatenate(best)))], ["score", "url"])
        columns = [asked.take(pa.array(found, pa.int64())), pa.array(hits, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), listed)]
        return pa.Table.from_arrays(columns, ["key", "hits", "best"])

    return score


def _matches(keys: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """``(key, hits, best)`` per distinct term set and block of pages: how many pages match, and the ``k`` best.

    Term sets and matching pages make far more pairs than there are rows in either table. So both are
    dealt into blocks, every two blocks meet in one task, and only the best pages leave it. Identical
    queries under many ids are scored once.
    """
    spark = postings.sparkSession
    folder = fresh_dir(spark, "search")
    held = postings.groupBy("url").agg(F.collect_list(F.struct("term", "score")).alias("held"))
    held.select("url", F.col("held.term").alias("terms"), F.col("held.score").alias("scores")).write.parquet(f"{folder}/pages")
    keys.select("key").where(F.size("key") > 0).distinct().write.parquet(f"{folder}/keys")
    pages, asked = spark.read.parquet(f"{folder}/pages"), spark.read.parquet(f"{folder}/keys")
    page_blocks, key_blocks = pages.count() // BLOCK_PAGES + 1, asked.count() // BLOCK_KEYS + 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pages = pages.withColumn("pages", F.pmod(F.hash("url"), F.lit(page_blocks))).withColumn("keys", every(key_blocks))
    asked = asked.withColumn("keys", F.pmod(F.hash("key"), F.lit(key_blocks))).withColumn("pages", every(page_blocks))
    both = pages.groupBy("pages", "keys").cogroup(asked.groupBy("pages", "keys"))
    return both.applyInArrow(_best_of_block(k), "key array<string>, hits long, best array<struct<score: long, url: string>>")


def best_pages(keys: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """``(key, url, score, rank)``: the ``k`` best pages per distinct term set, by score descending then URL."""
    w = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("url"))
    found = _matches(keys, postings, k).select("key", F.explode("best").alias("page")).select("key", "page.url", "page.score")
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def search_top_k(requests: DataFrame, postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best pages per query id, by score descending then URL."""
    keys = query_keys(requests)
    return keys.where(F.size("key") > 0).join(best_pages(keys, postings, k), "key").select("query_id", "rank", "url", "score")


def search_hit_counts(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Per query id: distinct terms, matching pages and the best page score."""
    keys = query_keys(requests)
    per_key = _matches(keys, postings, 1).groupBy("key").agg(
        F.sum("hits").alias("hits"), F.max(F.col("best")[0]["score"]).alias("best_score")
    )
    return keys.join(per_key, "key", "left").select(
        "query_id",
        F.size("key").cast("long").alias("terms"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        F.col("best_score").cast("long").alias("best_score"),
    )


def term_document_frequency(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("score").cast("long").alias("total_score")
    )
