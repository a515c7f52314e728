"""Jobs over a folder with a ``documents`` table: ``(spark, folder) -> DataFrame``, one row per document.

Tokenizer files are read from ``vocabularies``, a folder that the environment variable
``TOKENIZER_DIR`` names unless it is given.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telarana.llm.byte_bpe import BpeFile, round_trip
from telarana.llm.decontamination import find_questions
from telarana.llm.language_id import identify_languages, sample_passages, train
from telarana.llm.line_dedup import remove_shared_lines
from telarana.llm.links import stored
from telarana.llm.ngram_join import join_similar
from telarana.llm.personal_data import KINDS, find_personal_data, written
from telarana.llm.secret_scan import KINDS as SECRET_KINDS
from telarana.llm.secret_scan import find_secrets
from telarana.llm.secret_scan import written as written_secrets
from telarana.llm.sharding import assign_shards
from telarana.llm.token_counts import count_tokens
from telarana.llm.token_store import read_tokens, write_tokens
from telarana.llm.vocabularies import TokenizerFile
from telarana.session import fresh_dir

#: Contractions, words, numbers, other marks and white space, as for the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SHARDS = 40
CONTEXT_TOKENS = 2048


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _word_tokenizer(vocabularies: str | None) -> TokenizerFile:
    return TokenizerFile.read(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True)


def byte_vocabulary(vocabularies: str | None = None) -> BpeFile:
    """The byte-level vocabulary for many languages."""
    return BpeFile.read(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN)


@F.arrow_udf(T.LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of token ids as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(one.values.to_numpy().astype("<u4").tobytes()) for one in ids], pa.int64())


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from its text. A fifth of the documents is held out of the training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(sample_passages(docs.filter(~held_out)))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def store_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as token ids, each ended by id 1, and report where each one is stored."""
    path = fresh_dir(spark, "tokens")
    write_tokens(documents(spark, folder), path, _word_tokenizer(vocabularies), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", _ids_crc32("token_ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 40 shards with nearly equal numbers of bytes."""
    docs = documents(spark, folder).select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    sharded = assign_shards(docs, SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Count the tokens of every document and mark those longer than a context of 2,048 tokens."""
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, _word_tokenizer(vocabularies), fresh_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def encode_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode the ids, and give digests of both."""
    file = byte_vocabulary(vocabularies)
    coded = documents(spark, folder).select("doc_id", round_trip(F.col("text"), file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by many sources from all documents."""
    return remove_shared_lines(documents(spark, folder)).select("doc_id", "text", "n_removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document holds, also with other numbers, names or units."""
    found = find_questions(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", (F.size("items") > 0).alias("contaminated"), "items")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses, card and phone numbers in every document, and count those of the strict patterns."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    strict = F.filter("spans", lambda span: span.strict)
    of_kind = lambda k: F.filter(strict, lambda span: span.kind == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose three-word shingles overlap by 90 % or more."""
    joined = join_similar(documents(spark, folder).select("doc_id", "text"), width=3, percent=90)
    return joined.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.col("class_id").alias("component_id"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document, and count those of the strict patterns."""
    # Found once: the spans are read several times below.
    found = stored(find_secrets(documents(spark, folder).select("doc_id", "text")).drop("text"), "secrets")
    strict = F.filter("spans", lambda span: span.kind != SECRET_KINDS.index("novel"))
    of_kind = lambda k: F.filter("spans", lambda span: span.kind == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(SECRET_KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(written_secrets(strict), 256).alias("base_sha256"), written_secrets(F.col("spans")).alias("spans"))
