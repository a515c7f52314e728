"""Read crawl tables with their declared schemas.

Reading with a declared schema keeps plans stable (no inference pass over the
files) and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telarana import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the crawl tables (see ``schemas.TABLES``) from ``folder``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_seed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Seed lines as a one-column ``value`` table.

    A ``.parquet`` path is read as a table of lines; anything else is read as a
    UTF-8 text file, one line per row.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.SEEDS).parquet(path)
    return spark.read.schema(schemas.SEEDS).text(path)
