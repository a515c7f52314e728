"""Similarity joins and fingerprints against plain-Python versions, on made-up texts."""

import random
import re
from itertools import combinations

import pytest

from telarana.llm.links import connected
from telarana.llm.minhash import fingerprint, likeness, near_duplicates
from telarana.llm.ngram_join import join_similar

SCHEMA = "doc_id long, text string, node string, class_id string"


def made_up_texts():
    """Families of near copies around several bases, a passage many texts share, short and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(30)]
    texts = []
    for size in (60, 90, 120):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(40)] + passage) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "One", "one two", "one two three", "ONE  two\nthree", "é É", "é É", "a\xa0b c d"]
    texts += [texts[0]] * 5
    return texts


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_classes(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((find(i), find(j)))
            parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_join_finds_every_link(spark, width, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "kept", "replaced") for i, text in enumerate(texts)], SCHEMA)
    rows = join_similar(docs, width, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.class_id) for row in rows} == expected_classes(texts, width, percent)
    assert len(rows) == len(texts) and {row.node for row in rows} == {"kept"}


def test_join_of_common_shingles_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("telarana.llm.ngram_join.BLOCK", 8)
    monkeypatch.setattr("telarana.llm.ngram_join.BANDED", 4)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.class_id) for row in join_similar(docs, 3, 90).collect()}
    assert found == expected_classes(texts, 3, 90)


@pytest.mark.parametrize(("matches", "shared", "common"), [(3, 1, 0), (6, 3, 0), (24, 8, 2)])
def test_join_of_short_and_long_prefixes(spark, monkeypatch, matches, shared, common):
    monkeypatch.setattr("telarana.llm.ngram_join.SHARED", shared)
    monkeypatch.setattr("telarana.llm.ngram_join.MATCHES", matches)
    monkeypatch.setattr("telarana.llm.ngram_join.COMMON", common)
    rng = random.Random(8)
    # Texts of 1 to 45 words out of few different ones share many shingles. Some are rare, so prefixes differ in length.
    texts = made_up_texts()[:100]
    for size in range(1, 46):
        base = [rng.choice("abcd") for _ in range(size)]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(size)] = rng.choice(["a", "b", f"own{rng.random()}"])
            texts.append(" ".join(copy + ["end"] * rng.randrange(3)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.class_id) for row in join_similar(docs, 3, 80).collect()}
    assert found == expected_classes(texts, 3, 80)


@pytest.mark.parametrize("run_links", [5, 1 << 18])
def test_components_of_chains_and_stars(spark, monkeypatch, run_links):
    monkeypatch.setattr("telarana.llm.links.RUN_LINKS", run_links)
    chain = [(i, i + 1) for i in range(10, 40)]
    random.Random(3).shuffle(chain)
    links = chain + [(i, 100) for i in range(101, 120)] + [(7, 7), (200, 3), (3, 200)]
    found = {row.node: row.root for row in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 120)} | {200: 3}


def test_join_of_no_rows_null_ids_and_repeated_rows(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "x y"), (None, None)]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("text", "class_id").collect()), key=repr) == sorted(
        [("a b c d e f", 7)] * 3 + [("x y", None), (None, None)], key=repr
    )


def test_minhash_classes(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates(docs).collect()}
    expected = {i: root for i, (_, root) in expected_classes(texts, 5, 80).items()}
    assert sum(found[i] == expected[i] for i in found) >= 0.95 * len(texts)
    assert all(expected[i] == expected[found[i]] for i in found)


def test_minhash_classes_of_pairs_with_a_shared_passage(spark):
    words = lambda name, n: [f"{name}-{i}" for i in range(n)]
    texts = [" ".join(words("all", 600) + words(f"pair{i // 2}", 40) + words(f"own{i}", 50)) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(80)}


def test_fingerprints_estimate_similarity(spark):
    texts = [" ".join(f"w{i}" for i in range(start, start + 400)) for start in (0, 0, 100, 1000)] + ["", None]
    docs = spark.createDataFrame([(texts[0], text) for text in texts], "a string, b string")
    near = [row[0] for row in docs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert near[0] == near[1] == 1 and abs(near[2] - 296 / 496) < 0.15 and near[3] < 0.05 and near[4] == near[5] == 0


def test_fingerprints_of_long_texts(spark):
    text = lambda start, end: " ".join(f"w{i}" for i in range(start, end))
    rows = [(text(0, 200_000), text(200_000, 400_000)), (text(0, 200_000), text(0, 100_000))]
    docs = spark.createDataFrame(rows, "a string, b string")
    unlike, half = [row[0] for row in docs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert unlike < 0.05 and abs(half - 0.5) < 0.15
