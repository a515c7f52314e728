"""The whole corpus build against plain Python: seeds, a recursive crawl over
the newest captures, page records and the field-weighted index."""

from collections import defaultdict

import pytest

from telarana.functions.analysis import spanish_stop_words
from telarana.functions.html import parse_page
from telarana.plans import jobs
from telarana.sources.tables import read_table
from tests.test_crawl_tables import origin, outcome
from tests.test_search_tables import analyse


def python_seed_to_index(spark, folder):
    seeds = {r.value.strip() for r in read_table(spark, folder, "seed_list").collect()} - {""}
    newest = {}
    for c in read_table(spark, folder, "capture_log").collect():
        if c.url not in newest or c.fetchedAt > newest[c.url].fetchedAt:
            newest[c.url] = c
    known = set(seeds)
    pages = {}
    level = sorted((0, u) for u in seeds)
    while level:
        new = {}
        for d, u in level:
            kind, _, text = outcome(newest.get(u))
            if kind != "success":
                continue
            page = parse_page(text)
            pages[u] = page
            if d + 1 <= 1:
                for link in page["links"]:
                    if origin(link) == origin(u) and link not in known:
                        new[link] = d + 1
        known.update(new)
        level = sorted((d, u) for u, d in new.items())
    stop = set(spanish_stop_words())
    scores = defaultdict(int)
    for url, page in pages.items():
        keywords = [m["content"] for m in page["metas"] if m["name"].lower() == "keywords" and m["content"]]
        fields = [(page["title"], 10), (page["content"], 1)]
        if keywords:
            fields += [(k.strip(), 5) for k in keywords[-1].split(",")]
        fields += [(h["text"], 3) for h in page["headings"] if h["level"] == 1]
        fields += [(h["text"], 2) for h in page["headings"] if h["level"] == 2]
        for text, weight in fields:
            for term in analyse(text, stop):
                scores[(term, url)] += weight
    return dict(scores)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_seed_to_index_equals_python(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.term, r.url): r.score for r in jobs.seed_to_index(spark, folder).collect()}
    assert got == python_seed_to_index(spark, folder)
