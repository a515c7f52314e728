"""Clean a corpus in stages: languages, shared lines, near copies, benchmark questions, token ids.

Each stage takes the rows that the one before kept, and is written before the next one reads it. All
but the last return the columns of ``documents``. Further columns of it stay as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telarana.llm.byte_bpe import round_trip
from telarana.llm.decontamination import find_questions
from telarana.llm.jobs import byte_vocabulary, documents
from telarana.llm.language_id import UNKNOWN, identify_languages, sample_passages, train
from telarana.llm.line_dedup import remove_shared_lines
from telarana.llm.links import has_words
from telarana.llm.ngram_join import join_similar
from telarana.session import fresh_dir


#: Columns that the stages read and change.
OWN = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for further columns, and the columns that undo it."""
    names = {name: name if name in OWN else f"further_{i}" for i, name in enumerate(docs.columns)}
    return docs.select(*(docs[f"`{old}`"].alias(new) for old, new in names.items())), [F.col(new).alias(old) for old, new in names.items()]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language, and name it. Those without letters go."""
    docs, columns = set_aside(docs)
    model = train(sample_passages(docs))
    found = identify_languages(docs, model).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share. Documents that had no others go."""
    docs, columns = set_aside(docs)
    cleaned = remove_shared_lines(docs).filter((F.col("n_removed") == 0) | has_words(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    docs, columns = set_aside(docs)
    classes = join_similar(docs.dropDuplicates(["doc_id", "text"]))
    return classes.filter(F.col("class_id").eqNullSafe(F.col("doc_id"))).select(*columns)


def without_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    docs, columns = set_aside(docs)
    found = find_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("items") == 0).select(*columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and check that the ids decode to them."""
    coded = docs.select("doc_id", "lang", "source", "text", round_trip(F.col("text"), byte_vocabulary()).alias("coded"))
    same = F.col("coded.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", F.col("coded.ids").alias("token_ids"), same.alias("decodes"))


STAGES = [
    ("language identification", known_languages),
    ("shared lines", own_lines),
    ("near copies", one_of_each),
    ("benchmark questions", without_questions),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    folder = fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
