"""Move a crawl from a document database into a crawl store, without fetching its pages again."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from telarana.plans.merge import merge_states
from telarana.plans.state import TABLE_SCHEMAS, CrawlStore
from telarana.sources.database_export import read_collection


def import_export(spark: SparkSession, exported: dict[str, str], root: str) -> CrawlStore:
    """Fill a new store at ``root`` from the exported collections ``frontier``, ``visited`` and ``errors``.

    ``exported`` names the file or folder of each. Lines without a document of the collection go to
    ``_quarantine`` below ``root``, with the name of the ``table``. Queued URLs that are also visited or
    failed leave the queue, and a URL exported twice keeps its latest record.
    """
    tables = []
    for table, schema in TABLE_SCHEMAS.items():
        rows, broken = read_collection(spark, exported[table], schema)
        broken.select(F.lit(table).alias("table"), "line").write.mode("append").parquet(f"{root}/_quarantine")
        tables.append(rows)
    return merge_states(CrawlStore(spark, root), [tuple(tables)])
