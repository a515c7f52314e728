"""Reference SQL (DuckDB dialect) for jobs whose result SQL states plainly.

Each ``sql/<job>.sql`` reads the crawl tables as views named after them
(``crawl_frontier``, ``visited_pages``, ``crawl_errors``, ``capture_log``,
``seed_list``, ``search_requests``) and returns the job's rows.  The files
are independent statements of the same results, used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
