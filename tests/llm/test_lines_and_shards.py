"""Line removal and sharding against plain-Python versions, on made-up texts."""

import random
from collections import defaultdict

import pytest

from telarana.llm.line_dedup import remove_shared_lines
from telarana.llm.sharding import assign_shards, write_shards


def test_shared_lines_stay_once(spark):
    rng = random.Random(1)
    pool = [f"line {i}" for i in range(60)] + ["", "  "]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 9))), f"s{rng.randrange(4 + i % 9)}", "x") for i in range(300)]
    rows += [(300, None, "s1", "x"), (301, "", None, "x"), (302, " line 1 \nonly here\nonly here", None, "x"), (302, "line 2", "s1", "x")]
    sites, first = defaultdict(set), {}
    for doc_id, text, site, _ in rows:
        for at, line in enumerate((text or "").split("\n")):
            sites[line.strip()] |= {site} - {None}
            first.setdefault(line.strip(), (doc_id, at))
    expected = []
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        stay = [line for at, line in enumerate(lines) if not line.strip() or len(sites[line.strip()]) < 8 or first[line.strip()] == (doc_id, at)]
        expected.append((doc_id, None if text is None else "\n".join(stay), len(lines) - len(stay), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line_hash string")
    found = remove_shared_lines(docs, min_sites=8).select("doc_id", "text", "n_removed", "line_hash").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert sum(row.n_removed for row in found) > 100


def test_long_passages_are_shared_from_two_sites_on(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    both, once, short = line("both", 51), line("once", 51), line("short", 50)
    rows = [(1, f"{both}\n{short}", "a"), (2, f"own\n {both}\n{short}", "b"), (3, once, "a"), (4, once, "a")]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {row.doc_id: row.text for row in found} == {1: rows[0][1], 2: f"own\n{short}", 3: once, 4: once}


def test_shared_lines_of_no_rows(spark):
    assert remove_shared_lines(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_texts_are_cut_into_lines_once(spark):
    docs = spark.createDataFrame([(i, f"menu\nown {i}", f"s{i}") for i in range(6)], "doc_id long, text string, source string")
    cleaned = remove_shared_lines(docs)
    assert "Generate" not in cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert {row.doc_id: row.text for row in cleaned.collect()} == {0: "menu\nown 0"} | {i: f"own {i}" for i in range(1, 6)}


@pytest.mark.parametrize("hot", [0, 3000])
def test_shards_are_equal_and_slots_gapless(spark, tmp_path, hot):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randrange(200), "x") for i in range(3000)] + [(9000 + i, "copy " * 9, "x") for i in range(hot)]
    rows += [(None, None, "x"), (5, "again", "x"), (5, "again", "x"), (7, "long" * 500, "x")]
    sharded = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, range string"), 8)
    found = sharded.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((i or -1, text or "") for i, text, _ in rows)
    by_shard = defaultdict(list)
    for row in found:
        assert row.size == len((row.text or "").encode()) + 16 and row.range == "x"
        by_shard[row.shard].append(row)
    total = sum(row.size for row in found)
    assert sorted(by_shard) == list(range(8))
    for part in by_shard.values():
        assert sorted(row.slot for row in part) == list(range(len(part)))
        assert abs(sum(row.size for row in part) - total / 8) <= 0.02 * total / 8 + 2016
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_shards_of_no_rows_and_one_row(spark):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema), 4).count() == 0
    assert assign_shards(spark.createDataFrame([(1, "a")], schema), 4).first().slot == 0


def test_long_documents_take_time_in_proportion_to_their_lines(spark):
    lines = [f"line {i}" for i in range(60_000)]
    docs = spark.createDataFrame([(i, "\n".join([f"own {i}", *lines, f"end {i}"]), f"site {i}") for i in range(5)], "doc_id long, text string, source string")
    found = {row.doc_id: (row.n_removed, row.text) for row in remove_shared_lines(docs).collect()}
    assert found == {0: (0, "\n".join(["own 0", *lines, "end 0"]))} | {i: (60_000, f"own {i}\nend {i}") for i in range(1, 5)}
