"""Search results as a result page shows them: titles, and the passage of each page that fits the query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.functions.analysis import analyse
from telarana.operators.search import best_pages, query_keys


def page_words(text: Column) -> Column:
    """The runs of characters other than Unicode white space."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\P{IsWhite_Space}+"), 0)


def _passages(asked: DataFrame, pages: DataFrame, length: int) -> DataFrame:
    """``(key, url, start)``: where the first passage with the most distinct terms of ``key`` starts.

    A passage can only be the first of its kind if its last word holds a term, or if it opens the page.
    So one passage per such word is looked at, not one per word. Each page carries the terms asked of it,
    so that its other words are dropped where they are read.
    """
    wanted = asked.select("key", "url", F.explode("key").alias("term"))
    words = pages.join(wanted.groupBy("url").agg(F.collect_set("term").alias("wanted")), "url").select("url", "wanted", F.posexplode("words").alias("at", "word"))
    terms = words.select("url", "at", F.explode(F.array_intersect(analyse(F.col("word")), "wanted")).alias("term"))
    hits = wanted.join(terms, ["url", "term"])
    ending = Window.partitionBy("key", "url").orderBy("at").rangeBetween(1 - length, 0)
    passages = hits.select("key", "url", F.greatest(F.col("at") - length + 2, F.lit(1)).alias("start"), F.size(F.collect_set("term").over(ending)).alias("n"))
    return passages.groupBy("key", "url").agg(F.min_by("start", F.struct(-F.col("n"), "start")).alias("start"))


def search_snippets(requests: DataFrame, postings: DataFrame, visited: DataFrame, k: int = 10, length: int = 30) -> DataFrame:
    """The ``k`` best pages per query id with their ``title`` and a ``snippet`` of at most ``length`` words.

    The snippet is the passage that holds the most distinct terms of the query, the first of several. A
    page that matches outside its content shows its beginning. Queries with the same terms are answered
    once, and only pages among the best of some query are read again.
    """
    keys = query_keys(requests).where(F.size("key") > 0)
    best = best_pages(keys, postings, k).select("key", "url", "rank")
    pages = visited.join(best.select("url").distinct(), "url", "left_semi").select("url", "title", page_words(F.col("content")).alias("words"))
    found = best.join(_passages(best, pages, length), ["key", "url"], "left").join(pages, "url")
    shown = F.array_join(F.slice("words", F.coalesce("start", F.lit(1)), length), " ")
    return keys.join(found.select("key", "url", "rank", "title", shown.alias("snippet")), "key").select("query_id", "rank", "url", "title", "snippet")
