"""Readers for crawl tables and seed files, and the live HTTP fetcher."""
