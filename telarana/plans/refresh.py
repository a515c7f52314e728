"""Keep stored pages fresh: fetch them again and replace those that changed since their visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telarana import schemas
from telarana.functions.html import parse_html
from telarana.operators.captures import classify
from telarana.operators.extract import page_records
from telarana.sources.web import http_date


def refresh_pages(visited: DataFrame, answers: DataFrame, path: str) -> DataFrame:
    """Write ``visited`` to ``path`` with the records that ``answers`` renew, and read it back with ``result``.

    ``answers`` holds one response per stored URL, with ``lastModified``. A page is ``kept`` when it could
    not be fetched, ``unmodified`` when the server dates it no later than the stored visit, and otherwise
    ``refreshed``: its record comes from the new text, under the stored URL. The table at ``path`` is a
    page table with the further column ``result``.
    """
    names = [field.name for field in schemas.VISITED.fields]
    stored = visited.select("url", F.struct(*(name for name in names if name != "url")).alias("stored"))
    modified = http_date(F.col("lastModified"))
    old = F.coalesce(modified <= F.col("stored.lastVisited"), F.lit(False))
    judged = stored.join(classify(answers), "url", "left").withColumn(
        "result", F.when(~F.col("outcome").eqNullSafe("success"), F.lit("kept")).when(old, F.lit("unmodified")).otherwise(F.lit("refreshed"))
    )
    renewed = F.col("result") == "refreshed"
    parsed = judged.select("url", "stored", "result", "fetchedAt", parse_html(F.when(renewed, F.col("text"))).alias("parsed"))
    # Both records are built for each row, and one of them is taken.
    new = page_records(parsed, "fetchedAt", "stored", "result")
    columns = (F.when(renewed, F.col(name)).otherwise(F.col(f"stored.{name}")).alias(name) for name in names if name != "url")
    new.select("url", *columns, "result").write.mode("overwrite").parquet(path)
    return visited.sparkSession.read.parquet(path)
