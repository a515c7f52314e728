"""Token counts of documents, looked up by content in a stored cache.

Each distinct content is encoded once per tokenizer version, however many documents hold it and
however often the corpus is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telarana.llm.columns import hidden
from telarana.llm.vocabularies import TokenizerFile, encoder
from telarana.session import path_exists

CACHE_SCHEMA = "content_digest binary, n_tokens long"
_ARROW_SCHEMA = pa.schema([("content_digest", pa.binary()), ("n_tokens", pa.int64())])

#: Texts encoded at a time, which bounds the working memory of a task.
ENCODED_ROWS = 512


def normalised(text: Column, tokenizer: TokenizerFile) -> Column:
    """The text as far as it matters for counting: white space counts only where it makes tokens."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " ")) if tokenizer.by_word else text


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole ``text``; null counts as empty.

    Counts missing from the folder ``cache`` are computed and appended to it first. One job at a time
    may write to a cache. A column ``n_tokens`` of ``docs`` is replaced; other columns stay.
    """
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer.digest}"
    carried, restored = hidden(docs, "n_tokens")
    content = normalised(F.col("text"), tokenizer)
    keyed = docs.select(*carried, content.alias("content"), F.unhex(F.sha2(content, 256)).alias("content_digest"))
    spark = docs.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ENCODED_ROWS):
                rows = batch.slice(first, ENCODED_ROWS)
                ids = encoder(tokenizer).encode(rows["content"])
                counts = pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64))
                yield pa.RecordBatch.from_arrays([rows["content_digest"], counts], schema=_ARROW_SCHEMA)

    # Copies of a content meet in each task first, then once per content.
    missing = keyed.groupBy("content_digest").agg(F.first("content").alias("content"))
    if path_exists(spark, folder):
        missing = missing.join(spark.read.schema(CACHE_SCHEMA).parquet(folder), "content_digest", "left_anti")
    missing.mapInArrow(counted, CACHE_SCHEMA).write.mode("append").parquet(folder)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    return keyed.drop("content").join(counts, "content_digest").select(*restored, "n_tokens")
