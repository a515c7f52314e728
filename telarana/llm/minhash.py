"""MinHash fingerprints of texts, and near-duplicate classes from them.

Each of ``PERMUTATIONS`` random hash functions orders all word shingles; a fingerprint holds 16 bits
of the first shingle of the text in each order. Two fingerprints agree in about as many places as the
texts' shingle sets overlap (Jaccard similarity).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telarana.llm.links import connected, distinct_texts, link_classes, linked_pairs, stored
from telarana.llm.ngram_join import candidates, profiles
from telarana.llm.shingles import shingle_hashes, text_slices

PERMUTATIONS = 128

#: Words per shingle.
WIDTH = 5

#: Places per band. Texts of similarity 0.8 share at least one of the 32 bands in all but 5 of
#: 10 million cases; unlike texts rarely share any.
BAND_PLACES = 4

_FACTORS = np.random.default_rng(7).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(8).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def _signatures(texts: pa.Array) -> np.ndarray:
    """One row per text with the low 16 bits of each minimum; all bits set for a text without words.

    The high bits of a minimum are nearly all zero in long texts, so they would not tell texts apart.
    """
    hashes, counts = shingle_hashes(texts, WIDTH)
    found = np.full((len(counts), PERMUTATIONS), 0xFFFF, np.uint16)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for k in range(PERMUTATIONS):
            found[filled, k] = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], starts).astype(np.uint16)
    return found


@F.arrow_udf(T.BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprints of whole texts. Equal texts have equal fingerprints; null counts as empty."""
    rows = [row.tobytes() for part in text_slices(texts) for row in _signatures(part)]
    return pa.array(rows, pa.binary())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of places in which two fingerprints agree; null where either is null."""
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([None if None in pair else float(np.mean(np.frombuffer(pair[0], np.uint16) == np.frombuffer(pair[1], np.uint16))) for pair in pairs], pa.float64())


def bands(signature: Column) -> Column:
    """Hashes of the fingerprint's bands, each with its number."""
    size = 2 * BAND_PLACES
    parts = F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_PLACES - 1))
    return F.transform(parts, lambda k: F.xxhash64(k, F.substring(signature, k * size + 1, F.lit(size))))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``class_id``, the smallest id that a row is linked to.

    Texts that share a band are compared by their shingles, and link at a similarity of ``percent``
    or more. The first text of each band is compared with the others, then all texts of a band that
    are not in one class yet. Texts without words link with nothing.
    """
    texts = distinct_texts(docs)
    signed = texts.select("node", fingerprint("text").alias("signature"))
    banded = stored(signed.select("node", F.explode(bands(F.col("signature"))).alias("shingle")), "bands")
    met = banded.groupBy("shingle").agg(F.min("node").alias("first"), F.count("*").alias("texts")).filter("texts > 1")
    shared = banded.join(met, "shingle")
    pairs = shared.filter("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    roots = connected(stored(linked_pairs(pairs, texts, WIDTH, percent), "links"))
    profile = stored(profiles(texts, WIDTH, percent).drop("prefix"), "profiles", clustered=True)
    # A band stands for a shingle here: texts that have it in common may be similar.
    others = candidates(shared.drop("first"), profile, roots, percent, all_partners=True)
    new = stored(linked_pairs(others, texts, WIDTH, percent), "links")
    return link_classes(docs, texts, roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(new))
