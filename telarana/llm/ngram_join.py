"""Similarity join of documents on word n-grams, exact for any threshold, as classes of linked texts.

All shingles are ordered by their hashes. Two similar texts must share shingles early in that order,
so only a prefix of each text's shingles is looked up. The shortest prefix makes sure of ``SHARED``
shared shingles, and each further shingle of one more. A text whose prefix holds shingles that many
others have would cost many candidates. It gets a prefix longer by as many shingles, up to ``MATCHES``
in all, and leaves as many common ones out of the lookup. Pairs are verified only if they meet in
``SHARED`` lookups and their prefixes share as many shingles as the shorter one makes sure of.

No link is lost by this. All texts rank common shingles alike and look up all others in their prefix.
A text that could leave out all its common ones still shares ``SHARED`` others with each similar text.
Two texts that could not both look up the least common of those they share.

Links matter only between texts that are not in one class yet. Two rounds look for one new partner
per text and shingle, which joins large groups of near copies by few links. The last round takes all
partners from other classes, so no link between classes is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.llm.links import connected, distinct_texts, link_classes, linked_pairs, stored
from telarana.llm.shingles import shingle_sets

#: The most shared shingles that the longest prefixes make sure of.
MATCHES = 24

#: Lookups in which two similar texts meet, if they have as many shingles in common.
SHARED = 8

#: Counters that estimate how many texts have a shingle. Their number is fixed, and every task gets them all.
COUNTERS = 1 << 16

#: A shingle is common if its counter exceeds the usual one by more than this, and by more than chance explains.
COMMON = 16

#: The texts of a shingle that more texts than this have are compared by bands of similar size.
BANDED = 64

#: Texts compared at once. The texts of a more common shingle are dealt out in blocks of this size,
#: and every two blocks meet in one group.
BLOCK = 16384

#: Shingles per text that the first rounds look up.
FIRST_LOOKUPS = 4

SKETCH_BITS = 512
_PROFILE = pa.schema([("node", pa.int64()), ("n_shingles", pa.int64()), ("sketch", pa.binary()), ("prefix", pa.list_(pa.int64()))])
_ADAPTED = _PROFILE.append(pa.field("matches", pa.int32())).append(pa.field("n_left_out", pa.int32()))


def needed(n_shingles: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The least overlap of a set of this size with any similar set."""
    return (percent * n_shingles + 99) // 100


def profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per node the size of its shingle set, a parity sketch and the longest prefix.

    Bit k of the sketch is the parity of the number of shingles with hash k. Two sketches differ in
    no more bits than the sets differ in shingles.
    """

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches, prefixes = [], [], []
            for one in shingle_sets(batch["text"], width):
                bits = np.bincount((one % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sizes.append(len(one))
                sketches.append(np.packbits(bits.astype(np.uint8)).tobytes())
                prefixes.append(one[: len(one) - needed(len(one), percent) + MATCHES].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))], schema=_PROFILE)

    return texts.select("node", "text").mapInArrow(profiled, "node long, n_shingles long, sketch binary, prefix array<long>")


def common_shingles(profile: DataFrame) -> np.ndarray:
    """For each of ``COUNTERS`` hashes the number of shingles in all prefixes, or 0 where it is not above the usual."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            counts += np.bincount(_counter(batch["prefix"].flatten().to_numpy()), minlength=COUNTERS)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(counts[met])], names=["counter", "texts"])

    found = profile.select("prefix").mapInArrow(counted, "counter int, texts long").groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["texts"].to_numpy()
    usual = np.median(counts)
    return np.where(counts > usual + 4 * math.sqrt(usual) + COMMON, counts, 0)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return shingles & (COUNTERS - 1)


def adapted(profile: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """``profile`` with each prefix as long as its ``common`` shingles require.

    ``matches`` is the number of shingles that the prefix makes sure of. The last ``n_left_out``
    shingles of the prefix are not looked up.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, matches, left_out = [], [], []
            bounds, shingles = batch["prefix"].offsets.to_numpy(), batch["prefix"].values.to_numpy()
            for size, first, last in zip(batch["n_shingles"].to_numpy(), bounds[:-1], bounds[1:], strict=True):
                longest = shingles[first:last]
                least = needed(int(size), percent)
                texts = common[_counter(longest)]
                # With SHARED - 1 + i more shingles, i common ones can be left out.
                more = np.arange(min(MATCHES, least))
                enough = np.cumsum(texts > 0)[size - least + more] <= more - (SHARED - 1)
                extra = int(enough.argmax()) if enough.any() else len(more) - 1
                prefix, texts = longest[: size - least + 1 + extra], texts[: size - least + 1 + extra]
                prefixes.append(prefix[np.lexsort((prefix, texts))])
                matches.append(extra + 1)
                left_out.append(min(max(extra - SHARED + 1, 0), np.count_nonzero(texts)))
            columns = [pa.array(prefixes, pa.list_(pa.int64())), pa.array(matches, pa.int32()), pa.array(left_out, pa.int32())]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n_shingles"], batch["sketch"], *columns], schema=_ADAPTED)

    return profile.mapInArrow(cut, "node long, n_shingles long, sketch binary, prefix array<long>, matches int, n_left_out int")


def lookups(profile: DataFrame) -> DataFrame:
    """Rows (shingle, node, texts): by which shingles of its prefix each text is looked up.

    ``texts`` is the number of texts looked up by the shingle. Shingles of one text find nothing.
    ``turn`` numbers the shingles of a text, those that most texts have first.
    """
    rows = profile.select("node", F.explode(F.slice("prefix", F.lit(1), F.size("prefix") - F.col("n_left_out"))).alias("shingle"))
    met = rows.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    costly_first = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    return rows.join(met, "shingle").select("shingle", "node", "texts", F.row_number().over(costly_first).alias("turn"))


def candidates(looked_up: DataFrame, profile: DataFrame, roots: DataFrame | None, percent: int, all_partners: bool) -> DataFrame:
    """Pairs (a, b) that share a looked-up shingle, may be similar and are in different classes.

    Unless ``all_partners``, each text gets one partner per shingle, for a few of its shingles. With all
    partners, the pairs must meet as often as similar texts do.
    """
    rows = looked_up if all_partners else looked_up.filter(F.col("turn") <= FIRST_LOOKUPS)
    if roots is None:
        rows = rows.withColumn("root", F.col("node"))
    else:
        rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        rows = rows.join(apart.select("shingle"), "shingle", "left_semi")
    rows = rows.join(profile.select("node", "n_shingles", "sketch"), "node")
    # Sizes of similar texts lie in one band or in two that are next to each other.
    band = F.floor(F.log("n_shingles") / math.log(100 / percent + 1e-9)) if percent < 100 else F.col("n_shingles")
    bands = F.when(F.col("texts") > BANDED, F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))
    blocks = F.ceil(F.col("texts") / BLOCK)
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("node", "shingle"), blocks)).withColumn("band", F.explode(bands))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    group = F.xxhash64("shingle", "band", F.least("own", "other"), F.greatest("own", "other"))
    grouped = dealt.select(group.alias("group"), "node", "n_shingles", "root", "sketch", F.xxhash64("node", "shingle").alias("order"))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # The last group may go on in the next batch.
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            group = rows["group"].to_numpy()
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0
            held = rows.slice(last).to_batches()
            yield _similar(rows.slice(0, last), percent, all_partners)
        if held:
            yield _similar(pa.Table.from_batches(held), percent, all_partners)

    pairs = grouped.repartition("group").sortWithinPartitions("group", "order").mapInArrow(met, "a long, b long, least int")
    if not all_partners:
        return pairs.select("a", "b").distinct()
    return pairs.groupBy("a", "b", "least").count().filter("count >= least").select("a", "b")


def _by_class(group: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of sorted groups that puts the rows of a class side by side, largest class first, and where each row's class ends."""
    roots = np.unique(root, return_inverse=True)[1]
    _, first, own, counts = np.unique(np.searchsorted(group, group) * len(root) + roots, return_index=True, return_inverse=True, return_counts=True)
    order = np.lexsort((first[own], -counts[own], group))
    own = own[order]
    ends = np.flatnonzero(np.append(own[1:] != own[:-1], True)) + 1
    return order, np.repeat(ends, np.diff(ends, prepend=0))


def _similar(rows: pa.Table, percent: int, all_partners: bool) -> pa.RecordBatch:
    """Compare the rows of each group, all groups at once, with the rows of later classes: the first one, the second one and so on."""
    found, least = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
    if len(rows):
        group = rows["group"].to_numpy()
        order, class_end = _by_class(group, rows["root"].to_numpy())
        group_end = np.searchsorted(group, group, side="right")
        node, size = rows["node"].to_numpy()[order], rows["n_shingles"].to_numpy()[order]
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), SKETCH_BITS // 64)[order]
        at, step = np.arange(len(rows)), 0
        while len(at := at[class_end[at] + step < group_end[at]]):
            other = class_end[at] + step
            sizes = size[at] + size[other]
            # The least overlap at which the pair is linked leaves so many shingles that only one text has.
            may_differ = sizes - 2 * (-(-percent * sizes // (100 + percent)))
            near = np.abs(size[at] - size[other]) <= may_differ
            near[near] = np.bitwise_count(sketch[at[near]] ^ sketch[other[near]]).sum(axis=1) <= may_differ[near]
            pairs = np.stack([at[near], other[near]], axis=1)
            if not all_partners:
                # One link joins the whole class.
                pairs, at = pairs[np.unique(pairs[:, 1], return_index=True)[1]], at[~near]
            found.append(node[pairs])
            least.append(np.minimum(SHARED, needed(size[pairs].min(axis=1), percent)))
            step += 1
    pairs = np.sort(np.concatenate(found), axis=1)
    columns = [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(np.concatenate(least).astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "least"])


def _matching(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Pairs whose prefixes share as many shingles as those of similar texts must."""
    # Half of each hash is enough here. Shingles of a text that agree in it may hide each other, which counts in favour of the pair.
    halves = F.transform("prefix", lambda shingle: F.shiftright(shingle, 16).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    side = lambda name: profile.select(F.col("node").alias(name), halves.alias(f"prefix_{name}"), F.col("matches").alias(f"matches_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    hidden = F.size("prefix_a") - F.size(F.array_distinct("prefix_a"))
    return both.filter(F.size(F.array_intersect("prefix_a", "prefix_b")) + hidden >= F.least("matches_a", "matches_b")).select("a", "b")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``n_shingles`` and ``class_id``.

    Two rows are linked when their sets of ``width``-word shingles overlap by ``percent`` or more
    (Jaccard). A text with fewer words has one shingle, all its words. ``class_id`` is the smallest
    doc_id that can be reached by links. Rows without words have no shingles and their own id.
    Columns with these names are replaced, other columns stay.
    """
    texts = distinct_texts(docs)
    longest = stored(profiles(texts, width, percent), "prefixes", clustered=True)
    profile = stored(adapted(longest, common_shingles(longest), percent), "profiles", clustered=True)
    looked_up = stored(lookups(profile), "lookups")
    links, roots = None, None
    for all_partners in (False, False, True):
        if links is not None:
            roots = connected(links)
        pairs = _matching(candidates(looked_up, profile, roots, percent, all_partners), profile)
        new = stored(linked_pairs(pairs, texts, width, percent), "links")
        # Classes found so far go on as links to their roots.
        links = new if roots is None else roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(new)
    joined = link_classes(docs, texts.join(profile.select("node", "n_shingles"), "node"), links)
    return joined.withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)))
