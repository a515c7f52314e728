"""The analyser and the ranking of the field-weighted index."""

import unicodedata

from pyspark.sql import functions as F

from telarana import schemas
from telarana.functions.analysis import analyse
from telarana.operators import search


def _visited(spark, rows):
    out = []
    for url, title, keywords, h1, h2, h3, content in rows:
        meta = (keywords, None, None, None, None, None)
        headers = (h1, h2, h3, None, None, None)
        out.append((url, False, title, meta, content, headers, None))
    return spark.createDataFrame(out, schemas.VISITED)


def test_analyser_laws(spark):
    texts = ["Canción", "CANCIÓN", unicodedata.normalize("NFD", "canción"), "las canciones", "casas y mesa", "oso 2026"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(analyse(F.col("t"))).collect()]
    assert got[0] == got[1] == got[2] == ["cancion"]
    assert got[3] == ["cancion"]
    assert got[4] == ["cas", "mes"]
    assert got[5] == ["oso", "2026"]


def test_ranking_case(spark):
    # Made-up pages and search queries for the test.
    visited = _visited(
        spark,
        [
            ("A", "Canción", None, None, None, None, ""),
            ("B", "", ["canciones"], None, None, None, ""),
            ("C", "", None, ["cancion"], None, None, "canción canción"),
            ("D", "", None, None, ["Canción"], None, ""),
            ("E", "", None, None, None, ["Canción"], "las"),
        ],
    )
    requests = spark.createDataFrame([(1, "las canciones"), (2, "  LAS CANCIONES?  "), (3, "las de"), (4, "")], "query_id bigint, query string")
    postings = search.build_search_index(visited)
    top = [(r.query_id, r.rank, r.url, r.score) for r in search.search_top_k(requests, postings, 10).orderBy("query_id", "rank").collect()]
    expected = [(1, 1, "A", 10), (1, 2, "B", 5), (1, 3, "C", 5), (1, 4, "D", 2)]
    assert top == expected + [(2,) + t[1:] for t in expected]
    hits = {r.query_id: (r.terms, r.hits, r.best_score) for r in search.search_hit_counts(requests, postings).collect()}
    assert hits == {1: (1, 4, 10), 2: (1, 4, 10), 3: (0, 0, None), 4: (0, 0, None)}


def test_query_terms_positions(spark):
    requests = spark.createDataFrame([(7, "Casa perro casas gato")], "query_id bigint, query string")
    got = [(r.position, r.term) for r in search.query_terms(requests).orderBy("position").collect()]
    assert got == [(1, "cas"), (2, "perr"), (4, "gat")]


def test_only_the_best_pages_of_each_block_leave_it(spark, monkeypatch):
    # Made-up pages and search queries for the test: each page matches most queries.
    monkeypatch.setattr(search, "BLOCK_PAGES", 40)
    monkeypatch.setattr(search, "BLOCK_KEYS", 7)
    words = [f"palabr{i}" for i in range(12)]
    scores = {f"http://a.test/{i % 10}/{i}": {word: 1 + i * j % 5 for j, word in enumerate(words) if i * j % 3 < 2} for i in range(200)}
    postings = spark.createDataFrame([(word, url, score) for url, held in scores.items() for word, score in held.items()], schemas.POSTINGS)
    queries = {i: {words[i % 12], words[i * 5 % 12], words[i * 7 % 11]} for i in range(30)}
    requests = spark.createDataFrame([(i, " ".join(sorted(query))) for i, query in queries.items()], schemas.SEARCH_REQUESTS)
    want_top, want_hits = set(), {}
    for i, query in queries.items():
        totals = {url: sum(score for word, score in held.items() if word in query) for url, held in scores.items()}
        found = sorted((-total, url) for url, total in totals.items() if total)
        want_top |= {(i, rank, url, -total) for rank, (total, url) in enumerate(found[:3], 1)}
        want_hits[i] = (len(query), len(found), -found[0][0])
    assert {tuple(row) for row in search.search_top_k(requests, postings, 3).collect()} == want_top
    assert {row.query_id: tuple(row)[1:] for row in search.search_hit_counts(requests, postings).collect()} == want_hits
    blocks = search._matches(search.query_keys(requests), postings, 3).collect()
    assert max(len(row.best) for row in blocks) == 3
    assert sum(row.hits for row in blocks) > 10 * sum(len(row.best) for row in blocks) / 3
