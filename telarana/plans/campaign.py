"""Several crawls in turn on one stored state, each continuing from what the last one stored.

A campaign reseeds the store and then runs crawls by name. The names are kept with every stored level, so
a campaign that was stopped, within a run or between two, is continued by calling it again with the
same store: finished runs are skipped, and an unfinished one goes on from its last level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telarana.plans.crawl import CrawlRun, CrawlSettings, Fetcher, crawl, crawl_stats, initialize_crawl
from telarana.plans.state import CrawlStore, crawl_output

#: The usual order: site roots first, then known sites in depth, then whatever is queued.
STEPS = (CrawlSettings(mode="explore"), CrawlSettings(mode="in-depth"), CrawlSettings(mode="normal"))


@dataclass
class Campaign:
    """A finished campaign: its store and its runs in order, the seeding left out."""

    store: CrawlStore
    runs: list[CrawlRun]

    def output(self) -> DataFrame:
        """One row per URL of the final state, with the number of the ``run`` that visited, failed or
        queued it. The seeding is run 1."""
        first = self.store.first_batch()
        numbers = [(first, 1)] + [(batch, number) for number, run in enumerate(self.runs, 2) for batch in run.batches]
        # One row per stored level.
        run_of = F.broadcast(self.store.spark.createDataFrame(numbers, "batch int, run int"))
        tables = (self.store.read_batches(table).join(run_of, "batch") for table in ("frontier", "visited", "errors"))
        return crawl_output(*tables, "run")


def write_stats(store: CrawlStore, run: CrawlRun, name: str) -> str:
    """Store the counters of a run per site and in total, and return their folder."""
    path = f"{store.root}/_stats/{name}"
    crawl_stats(store, run).write.mode("overwrite").parquet(path)
    return path


def run_campaign(
    spark: SparkSession, seeds: DataFrame, root: str, fetch: Fetcher, steps: tuple[CrawlSettings, ...] = STEPS, name: str = "campaign"
) -> Campaign:
    """Replace the state at ``root`` by the seed lines and run ``steps`` on it.

    ``name`` tells this campaign from others on the same store. URLs that time out stay queued, and each
    later run that selects them tries them again. The counters of each run are stored below ``_stats``.
    """
    store = initialize_crawl(spark, seeds, root, run=f"{name}/1")
    runs = []
    for number, settings in enumerate(steps, 2):
        run = crawl(store, fetch, settings, run=f"{name}/{number}")
        write_stats(store, run, f"{name}-{number}")
        runs.append(run)
    return Campaign(store, runs)
