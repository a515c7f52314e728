"""Group spelling variants: words that differ by one character, each led to its most frequent form.

All words walk through a trie of the vocabulary together, one level per join. A state is a word, the
position reached in it, a node of the trie and whether an edit was made. At a node that the word shares,
a state may leave it on another edge, by replacing or inserting a character; from there on it must follow
the word. States that end where a word ends are neighbours.

Two words that differ by one character share their first half or their last half. So a word leaves its
own path only in its second half, once in the trie of the words and once in that of the reversed ones,
where few other edges are left. Edges carry the characters that may follow them, and states that could
not take their next step are not made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telarana.llm.links import stored
from telarana.llm.shingles import mix

#: Words of more characters than this are compared by hashes that leave out one character, as a walk
#: of one join per character would take long.
LONGEST = 40

#: Stands for the end of a word. Words must not hold it.
END = "\x00"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WHOLE, _SHORTER, _OPEN = 0, 1, 2


def _node(side: Column, prefix: Column) -> Column:
    return F.xxhash64(side, prefix)


def _trie(paths: DataFrame, least_depth: int) -> DataFrame:
    """Rows (node, depth, edges) of the tries of all ``paths`` (side, path), from a depth on.

    An edge has its character, the node it leads to, and all characters that may follow there.
    """
    depth = F.explode(F.sequence(F.lit(least_depth), F.length("path") - 1)).alias("depth")
    steps = paths.select("side", "path", depth).select(
        "side", F.substring("path", F.lit(1), F.col("depth")).alias("prefix"), F.substring("path", F.col("depth") + 1, F.lit(1)).alias("next")
    )
    # Distinct steps first: these are few per prefix, however many words have it.
    after = steps.distinct().groupBy("side", "prefix").agg(F.array_join(F.collect_list("next"), "").alias("following"))
    parent = F.substring("prefix", F.lit(1), F.length("prefix") - 1)
    edge = F.struct(F.substring("prefix", -1, 1).alias("label"), _node(F.col("side"), F.col("prefix")).alias("child"), "following")
    edges = after.filter(F.length("prefix") > least_depth).select(_node(F.col("side"), parent).alias("node"), F.length(parent).alias("depth"), edge.alias("edge"))
    return edges.groupBy("node", "depth").agg(F.collect_list("edge").alias("edges"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Take all states (side, path, at, node, edited) one level down, or past an edit."""
    own = F.substring("path", F.col("at") + 1, F.lit(1))
    follows, other = F.col("edge.label") == own, F.col("edge.label") != own
    # Of two words of one length, only the smaller one looks for the other.
    replaced = ~F.col("edited") & (own != END) & (F.col("edge.label") > own)
    ways = F.array(F.when(F.when(F.col("edited"), follows).otherwise(replaced), F.col("at") + 1), F.when(~F.col("edited") & other, F.col("at")))
    moved = states.join(edges, "node").select("side", "path", "at", "edited", F.explode("edges").alias("edge"))
    moved = moved.select("side", "path", "edge", F.explode(F.array_compact(ways)).alias("at"))
    due = F.substring("path", F.col("at") + 1, F.lit(1))
    return moved.filter(F.instr("edge.following", due) > 0).select("side", "path", "at", F.col("edge.child").alias("node"), F.lit(True).alias("edited"), (due == END).alias("done"))


def _walked(words: DataFrame, least: int, longest: int) -> DataFrame:
    """Pairs (a, b) of ``words`` (word) that differ by one character, each once or twice."""
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("path")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("path")))).alias("s")
    paths = stored(words.select(sides).select("s.side", F.concat("s.path", F.lit(END)).alias("path")), "paths")
    trie = stored(_trie(paths, least // 2).sortWithinPartitions("depth"), "trie")
    size = F.length("path") - 1
    half = F.floor(size / 2)
    own = paths.withColumn("leaves", F.when(F.col("side") == 0, half).otherwise(size - half))
    columns = ["side", "path", "at", "node", "edited"]
    levels = []
    for depth in range(least // 2, longest + 1):
        shared = own.filter((F.col("leaves") <= depth) & (size >= depth)).select(
            "side", "path", F.lit(depth).alias("at"), _node(F.col("side"), F.substring("path", 1, depth)).alias("node"), F.lit(False).alias("edited")
        )
        states = shared.unionByName(levels[-1].filter("not done").select(*columns)) if levels else shared
        levels.append(stored(_step(states, trie.filter(F.col("depth") == depth).drop("depth")), "states"))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    ends = paths.select(_node(F.col("side"), F.substring("path", F.lit(1), size)).alias("node"), F.col("path").alias("other"))
    letters = lambda path: F.replace(path, F.lit(END), F.lit(""))
    word = lambda path: F.when(F.col("side") == 0, letters(path)).otherwise(F.reverse(letters(path)))
    return found.filter("done").join(ends, "node").select(word(F.col("path")).alias("a"), word(F.col("other")).alias("b"))


def _hashed(words: DataFrame) -> DataFrame:
    """The same for long words: by hashes of each word, of it without one character, and of it with one open."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist(), strict=True):
                codes = mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
                powers = np.cumprod(np.full(len(codes), _BASE))
                upto = np.cumsum(codes * powers)
                before, whole = upto - codes * powers, upto[-1:]
                hashes = np.concatenate([whole, before + (whole - upto) * _INVERSE, whole - codes * powers])
                kinds = np.repeat([_WHOLE, _SHORTER, _OPEN], [1, len(codes), len(codes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), key)), pa.array(hashes.view(np.int64)), pa.array(kinds)], names=["id", "hash", "kind"])

    named = words.select(F.xxhash64("word").alias("id"), "word")
    hashes = stored(named.mapInArrow(hashed, "id long, hash long, kind int").distinct(), "word_hashes")
    of = lambda kind, name: hashes.filter(F.col("kind") == kind).select("hash", F.col("id").alias(name))
    # At most one word per character shares a hash of the open kind.
    pairs = of(_WHOLE, "x").join(of(_SHORTER, "y"), "hash").unionByName(of(_OPEN, "x").join(of(_OPEN, "y"), "hash").filter("x < y")).select("x", "y").distinct()
    both = pairs.join(named.toDF("x", "a"), "x").join(named.toDF("y", "b"), "y")
    return both.select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of distinct ``words`` (word) that differ by one inserted, deleted or replaced character, in both orders."""
    sizes = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    if sizes[0] is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    # Words of just this length have neighbours on both sides.
    found = _walked(words.filter(F.length("word") <= LONGEST), sizes[0], min(sizes[1], LONGEST))
    if sizes[1] > LONGEST:
        found = found.unionByName(_hashed(words.filter(F.length("word") >= LONGEST)))
    # Hashes stand for prefixes and words, so what they find is checked.
    checked = found.filter(F.levenshtein("a", "b", 1) == 1)
    ways = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("way")
    return checked.select(ways).select("way.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For rows (word, form) the last word that is reached by following forms."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = stored(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Spelling variants among the words of ``occurrences`` (word), one row per word.

    Words have ``min_length`` characters and ``min_count`` occurrences (``n``) or more. The ``form`` of a
    word is the most frequent word that differs from it by one character, if that is at least
    ``dominance`` times as frequent as the word, otherwise null. Of equally frequent ones it is the
    first in the order of code points. ``root`` is reached by following forms, and is the word itself
    without one. ``n_near`` counts the words that differ by one character; ``form_n`` is ``n`` of the form.

    ``dominance`` must be above 1, so that forms lead to ever more frequent words. Null words and other
    columns are left out. An empty table gives an empty table.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counted = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= min_count), "words")
    near = near_words(words.select("word")).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    leads = -F.col("best.order") >= dominance * F.col("n")
    chosen = words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("best.order")).alias("form_n")
    )
    chosen = stored(chosen, "forms")
    rooted = chosen.join(_roots(chosen.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
