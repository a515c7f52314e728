"""Read collections that a document database exported as text, one JSON document per line.

Fields may come in any order, and those without a value may be left out. Dates are objects with the key
``$date``, which holds ISO 8601 text or, for dates outside 1970 to 9999, milliseconds since 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Holds the line when it is no JSON document of the schema.
_BROKEN = "_broken"

_DATE = T.StructType([T.StructField("$date", T.StringType())])


def _timestamp(date: Column) -> Column:
    text = date["$date"]
    millis = F.coalesce(F.get_json_object(text, "$.$numberLong"), text).try_cast("long")
    return F.when(millis.isNotNull(), F.timestamp_millis(millis)).otherwise(text.try_cast("timestamp"))


def read_collection(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The documents at ``path`` as rows of ``schema``, and the lines (``line``) that hold none.

    A document needs a text ``url`` and values of the declared types. Numbers are accepted where text is
    declared, and dates that cannot be read make the line a broken one. Blank lines are skipped.
    """
    dates = {field.name for field in schema if field.dataType == T.TimestampType()}
    stored = [T.StructField(field.name, _DATE if field.name in dates else field.dataType) for field in schema]
    options = {"columnNameOfCorruptRecord": _BROKEN}
    # JSON escapes the line breaks within texts. Others than \n may stand in them as they are.
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line")).where(F.col("line").rlike(r"\S"))
    parsed = lines.select("line", F.from_json("line", T.StructType([*stored, T.StructField(_BROKEN, T.StringType())]), options).alias("d"))
    columns = [(_timestamp(F.col(f"d.{field.name}")) if field.name in dates else F.col(f"d.{field.name}")).alias(field.name) for field in schema]
    undated = [F.col(f"d.{name}").isNotNull() & _timestamp(F.col(f"d.{name}")).isNull() for name in dates]
    bad = F.col(f"d.{_BROKEN}").isNotNull() | F.col("d.url").isNull()
    for column in undated:
        bad = bad | column
    judged = parsed.withColumn("bad", F.coalesce(bad, F.lit(True)))
    return judged.where(~F.col("bad")).select(*columns), judged.where("bad").select("line")
