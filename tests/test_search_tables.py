"""The index and search jobs over whole tables against a plain-Python analyser."""

import re
import unicodedata
from collections import defaultdict

import pytest
import regex

from telarana.functions.analysis import spanish_stop_words
from telarana.plans import jobs
from telarana.sources.tables import read_table

FOLD = str.maketrans("áéíóúü", "aeiouu")
STEM = re.compile(r"^(.{3,}?)[aeo]s?\Z", re.S)


def analyse(text, stop):
    if text is None:
        return []
    words = regex.findall(r"[\p{L}\p{N}]+", unicodedata.normalize("NFC", text).lower())
    return [STEM.sub(r"\1", w.translate(FOLD)) for w in words if w not in stop]


def python_postings(spark, folder):
    stop = set(spanish_stop_words())
    scores = defaultdict(int)
    for page in read_table(spark, folder, "visited_pages").collect():
        fields = [(page.title, 10), (page.content, 1)]
        fields += [(k, 5) for k in (page.meta.keywords or [])]
        fields += [(h, 3) for h in (page.headers.h1 or [])]
        fields += [(h, 2) for h in (page.headers.h2 or [])]
        for text, weight in fields:
            for term in analyse(text, stop):
                scores[(term, page.url)] += weight
    return scores


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def postings(spark, folder):
    return python_postings(spark, folder)


def test_index_equals_python(spark, folder, postings):
    got = {(r.term, r.url): r.score for r in jobs.build_search_index(spark, folder).collect()}
    assert got == dict(postings)


def test_top_k_and_hit_counts_equal_python(spark, folder, postings):
    stop = set(spanish_stop_words())
    by_term = defaultdict(dict)
    for (term, url), score in postings.items():
        by_term[term][url] = score
    want_top, want_hits = [], []
    for q in read_table(spark, folder, "search_requests").collect():
        terms = set(analyse(q.query, stop))
        page_scores = defaultdict(int)
        for t in terms:
            for url, s in by_term.get(t, {}).items():
                page_scores[url] += s
        ranked = sorted(page_scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want_top += [(q.query_id, i + 1, url, s) for i, (url, s) in enumerate(ranked)]
        want_hits.append((q.query_id, len(terms), len(page_scores), max(page_scores.values()) if page_scores else None))
    got_top = sorted(tuple(r) for r in jobs.search_top_k(spark, folder).collect())
    got_hits = sorted(tuple(r) for r in jobs.search_hit_counts(spark, folder).collect())
    assert got_top == sorted(want_top)
    assert got_hits == sorted(want_hits)


def test_term_document_frequency_equals_python(spark, folder, postings):
    want = defaultdict(lambda: [0, 0])
    for (term, _), score in postings.items():
        want[term][0] += 1
        want[term][1] += score
    got = {r.term: [r.pages, r.total_score] for r in jobs.term_document_frequency(spark, folder).collect()}
    assert got == dict(want)
