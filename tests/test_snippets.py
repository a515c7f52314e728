"""Search snippets against a search through all passages of each page."""

import random

import regex

from telarana import schemas
from telarana.functions.analysis import spanish_stop_words
from telarana.operators.search import build_search_index, search_top_k
from telarana.operators.snippets import _passages, search_snippets
from telarana.plans import jobs
from telarana.sources.tables import read_table
from tests.test_search_tables import analyse


def brute_force(content, terms, stop, length=30):
    words = regex.findall(r"\P{White_Space}+", content or "")
    held = [set(analyse(word, stop)) & terms for word in words]
    starts = range(max(1, len(words) - length + 1))
    best = max(starts, key=lambda at: (len(set().union(*held[at : at + length])), -at))
    return " ".join(words[best : best + length])


def check(spark, requests, visited, top, got, length=30):
    stop = set(spanish_stop_words())
    pages = {row.url: row for row in visited.collect()}
    asked = {row.query_id: set(analyse(row.query, stop)) for row in requests.collect()}
    want = {
        (row.query_id, row["rank"], row.url, pages[row.url].title, brute_force(pages[row.url].content, asked[row.query_id], stop, length))
        for row in top.collect()
    }
    rows = [tuple(row) for row in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_snippets_of_whole_tables(spark, sf001):
    requests, visited = (read_table(spark, sf001, name) for name in ("search_requests", "visited_pages"))
    check(spark, requests, visited, jobs.search_top_k(spark, sf001), jobs.search_snippets(spark, sf001))


def test_short_passages_of_made_up_pages(spark):
    random.seed(5)
    words = ["Ciudades,", "ciudad", "mar/sol", "de", "río", "río", "x", "y", "z", "w", "v"]
    gaps = [" ", "\n", " ", "  "]
    texts = ["".join(random.choice(words) + random.choice(gaps) for _ in range(n)) for n in (*range(12), *[40] * 30)]
    rows = [(f"http://a.test/{i}", False, "sol" if i % 3 else None, None, text, None, None) for i, text in enumerate(texts)]
    visited = spark.createDataFrame([*rows, ("http://a.test/none", False, "sol", None, None, None, None)], schemas.VISITED)
    queries = ["ciudad sol río", " CIUDAD sol río", "de", "", "mar", "nothing"]
    requests = spark.createDataFrame(list(enumerate(queries)), schemas.SEARCH_REQUESTS)
    postings = build_search_index(visited)
    got = search_snippets(requests, postings, visited, k=50, length=4)
    check(spark, requests, visited, search_top_k(requests, postings, 50), got, 4)
    by_query = {i: {row[2:] for row in got.where(f"query_id = {i}").select("query_id", "rank", "url", "snippet").collect()} for i in (0, 1)}
    assert by_query[0] == by_query[1] and ("http://a.test/none", "") in by_query[0]


def test_words_that_no_query_asks_for_are_dropped_before_the_join(spark):
    # Made-up texts for the test.
    pages = spark.createDataFrame([("http://a.test/", ["sol", "mar"] * 50 + ["ciudad"])], "url string, words array<string>")
    asked = spark.createDataFrame([(["ciudad"], "http://a.test/")], "key array<string>, url string")
    assert [row.start for row in _passages(asked, pages, 30).collect()] == [72]
    plan = _passages(asked, pages, 30)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan
