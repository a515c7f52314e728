"""Spark jobs that crawl the web into a searchable Spanish corpus.

The package turns tables of recorded or live HTTP captures into page records
(title, meta tags, headings, body text, links), keeps a deduplicated crawl
frontier beside tables of visited and failed URLs, expands the link graph level
by level within depth and per-site budgets, and builds a field-weighted text
index for ranked search.  Every job is a DataFrame plan on stock Spark; Python
runs per row only where HTML has to be tokenised or a URL fetched.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
