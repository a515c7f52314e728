"""Spread documents over shards of equal size by ranges of a key.

The key is a hash of the text, then the document id. A size-weighted sample of keys gives the
boundaries of many small ranges. Each range is summed exactly, and shards are cut at equal sums.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telarana.llm.columns import hidden

#: Bytes that every document counts beside its text, for what surrounds it in a file.
OVERHEAD_BYTES = 16

#: Ranges per shard. More ranges make smaller sorting tasks.
RANGES_PER_SHARD = 32

#: Keys sampled per range, on average.
SAMPLES_PER_RANGE = 16

#: Copies of a text stay in one shard while they hold at most this part of it.
TOGETHER = 0.01


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``size``, ``shard`` from 0 and ``slot`` in its shard from 0.

    ``size`` is the UTF-8 length of the text (null: none) plus ``OVERHEAD_BYTES``. Shards differ in
    size by little more than their largest document. Copies of a text stay together unless they
    hold more than ``TOGETHER`` of a shard; such a group is cut between rows.
    Rows that are alike in every way may swap slots. Columns with these names are replaced.
    """
    carried, restored = hidden(docs, "size", "shard", "slot")
    sized = docs.select(
        *carried,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
        F.xxhash64(F.col("doc_id").cast("string"), F.lit("order")).alias("id_key"),
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    target = max(total / shards, 1)

    ranged = _with_range(sized, total, shards * RANGES_PER_SHARD)
    # One row per range: a fixed number, whatever the input.
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
    )

    in_range = Window.partitionBy("range").orderBy("text_key", "id_key").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy("range", "text_key")
    placed = (
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("row", F.col("first_row") + F.count("*").over(in_range) - 1)
        .withColumn("start", F.col("first_byte") + F.sum("size").over(in_range) - F.col("size"))
        .withColumn("copies_start", F.min("start").over(copies))
        .withColumn("copies_bytes", F.sum("size").over(copies))
        .withColumn("cut_at", F.when(F.col("copies_bytes") <= TOGETHER * target, F.col("copies_start")).otherwise(F.col("start")))
        .withColumn("shard", F.least(F.floor(F.col("cut_at") / target), F.lit(shards - 1)).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("shard_row"))
    numbered = placed.join(F.broadcast(first), "shard")
    return numbered.select(*restored, "size", "shard", (F.col("row") - F.col("shard_row")).alias("slot"))


def _with_range(sized: DataFrame, total: int, ranges: int) -> DataFrame:
    """Add the ``range`` of each row's key, from boundaries at quantiles of a size-weighted sample."""
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1)
    # A row is drawn as often as steps fit into its size, the rest by chance: a fixed number in all.
    chance = F.pmod(F.xxhash64("id_key", "text_key", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    drawn = sized.select("text_key", "id_key", F.floor(F.col("size") / step + chance).cast("int").alias("times"))
    sample = sorted((row.text_key, row.id_key) for row in drawn.filter("times > 0").collect() for _ in range(row.times))
    keys = sorted(set(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
    cuts = Counter(text_key for text_key, _ in keys)
    # Only texts whose copies overfill a range are divided, by document id.
    keys = [(text_key, id_key if cuts[text_key] > 1 else np.iinfo(np.int64).min) for text_key, id_key in keys]
    bounds = np.array(keys, dtype=[("text_key", np.int64), ("id_key", np.int64)])

    @F.pandas_udf("int")
    def range_of(text_key: pd.Series, id_key: pd.Series) -> pd.Series:
        rows = np.empty(len(text_key), bounds.dtype)
        rows["text_key"], rows["id_key"] = text_key, id_key
        return pd.Series(np.searchsorted(bounds, rows, side="right").astype(np.int32))

    return sized.withColumn("range", range_of("text_key", "id_key"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, one folder ``shard=N`` per shard."""
    sharded.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
