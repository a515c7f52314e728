"""Token ids of documents as ORC files that can be read by stripe and pruned by document id.

Each row holds one document's ids. ORC packs them with its integer run-length encoding. Rows are
sorted by document id, so the row indexes hold narrow ranges of it; Bloom filters on the document id
answer point lookups within a range. Readers split files at stripes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telarana.llm.shingles import text_slices
from telarana.llm.vocabularies import TokenizerFile, encoder

SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"
_ARROW_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32()))]
)

#: Bytes of text encoded at a time, which bounds the working memory of a task.
ENCODED_BYTES = 1 << 23


def write_tokens(docs: DataFrame, path: str, tokenizer: TokenizerFile, end_id: int, stripe_mb: int = 64) -> None:
    """Encode the whole text of every row of ``docs`` (doc_id, text) and write it below ``path``.

    Every document ends with ``end_id``. A null text counts as empty. Rows without an id come first,
    and rows that share an id follow each other in an order that their texts decide. Other columns are
    left out. An empty table gives a folder of files without rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for texts in text_slices(batch["text"], ENCODED_BYTES):
                rows = batch.slice(first, len(texts))
                first += len(texts)
                ids = _with_end(encoder(tokenizer).encode(texts.cast(pa.string())), end_id)
                counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                starts = done + np.cumsum(counts) - counts
                done += int(counts.sum())
                columns = [rows["doc_id"], pa.array(np.full(rows.num_rows, part, np.int32)), pa.array(starts), pa.array(counts), ids]
                yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The texts are dealt out before they are encoded: choosing the ranges reads the rows once more.
    # Samples of the keys go to the driver, so a hash stands for the text.
    keys = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, *keys)
    (
        rows.sortWithinPartitions(*keys)
        .mapInArrow(encoded, SCHEMA)
        .write.option("maxRecordsPerFile", 0)
        .option("compression", "zstd")
        .option("orc.stripe.size", stripe_mb << 20)
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def _with_end(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append one id to every list."""
    ends = ids.offsets.to_numpy()[1:]
    values = np.insert(ids.values.to_numpy(), ends, end_id).astype(np.int32)
    offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def read_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents with ``start``, the number of ids of all documents before them, and their ids.

    With ``doc_ids``, only those documents: the scan skips files, stripes and row groups by their
    ranges and Bloom filters.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    # One row per written part, so this table is as small as the list of files.
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    if doc_ids is not None:
        stored = stored.filter(F.col("doc_id").isin(list(doc_ids)))
    located = stored.join(F.broadcast(offsets), "part")
    return located.select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")
