"""Page extraction: one tokenising pass per page, then Column projections.

``parse_pages`` adds the ``parsed`` struct (see ``functions.html``) once;
the other functions read fields of it, so a plan that needs titles, headings,
content, meta tags and links still tokenises each page a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telarana.functions.html import parse_html
from telarana.functions.urls import strip_ws, url_is_root, url_origin
from telarana.schemas import HEADING_LEVELS, META_NAMES


def explode_items(df: DataFrame, keep: list, items: Column, name: str, position: str | None = None) -> DataFrame:
    """One row per element of ``items`` (whose elements are never NULL), with
    the ``keep`` columns and, when ``position`` is given, a 0-based position.

    The outer generator is used and its NULL row for an empty array dropped.
    An inner ``explode`` lets the optimizer infer a ``size(items) > 0`` filter
    and push it below the projection that tokenises the page, which would run
    the tokeniser twice per page.
    """
    if position is None:
        out = df.select(*keep, F.explode_outer(items).alias(name))
    else:
        out = df.select(*keep, F.posexplode_outer(items).alias(position, name))
    return out.where(F.col(name).isNotNull())


def parse_pages(pages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``parsed`` from the page text column (drops the text)."""
    return pages.withColumn("parsed", parse_html(F.col(text_col))).drop(text_col)


def page_title(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", F.col("parsed.title").alias("title"))


def page_content(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", F.col("parsed.content").alias("content"))


def page_headings(parsed: DataFrame) -> DataFrame:
    """Long form: one row per heading with its level and position in the level."""
    return explode_items(parsed, ["url"], F.col("parsed.headings"), "h").select(
        "url", F.col("h.level").alias("level"), F.col("h.position").alias("position"), F.col("h.text").alias("text")
    )


def split_keywords(value: Column) -> Column:
    """Split on ',' and strip every item; empty items, repeats and case stay."""
    return F.transform(F.split(value, ",", -1), lambda k: strip_ws(k))


def meta_value(name: str) -> Column:
    """Content of the last named meta tag (non-empty content only)."""
    return F.try_element_at(F.filter(F.col("parsed.metas"), lambda m: m["name"] == F.lit(name)), F.lit(-1))["content"]


def meta_struct(names=META_NAMES) -> Column:
    fields = []
    for name in names:
        value = meta_value(name)
        fields.append((split_keywords(value) if name == "keywords" else value).alias(name))
    return F.struct(*fields)


def page_meta(parsed: DataFrame, names=META_NAMES) -> DataFrame:
    """Pivot the named meta tags into columns, the last non-empty value winning."""
    return parsed.select("url", meta_struct(names).alias("m")).select("url", "m.*")


def headers_struct() -> Column:
    """``struct<h1..h6: array<string>>``; a level with no heading is NULL."""
    return F.struct(*[_level_texts(level) for level in HEADING_LEVELS])


def _level_texts(level: int) -> Column:
    texts = F.transform(F.filter(F.col("parsed.headings"), lambda h: h["level"] == F.lit(level)), lambda h: h["text"])
    return F.when(F.size(texts) > 0, texts).alias(f"h{level}")


def internal_links(links: Column, page_url: Column) -> Column:
    """The links of ``links`` whose origin equals the origin of ``page_url``."""
    origin = url_origin(page_url)
    return F.filter(links, lambda link: url_origin(link) == origin)


def kept_links(all_links: bool) -> Column:
    """Absolute links of the page, restricted to its own origin unless ``all_links``."""
    links = F.col("parsed.links")
    return links if all_links else internal_links(links, F.col("url"))


def page_links(parsed: DataFrame, all_links: bool = False) -> DataFrame:
    """One row per kept link with its 1-based position among the kept links."""
    return explode_items(parsed, ["url"], kept_links(all_links), "link", "pos").select(
        "url", (F.col("pos") + 1).cast("int").alias("position"), "link"
    )


def page_records(parsed: DataFrame, visited_at: str = "fetchedAt", *more: str) -> DataFrame:
    """Full visited-table rows (without links), followed by the columns ``more`` of ``parsed``."""
    return parsed.select(
        "url",
        url_is_root("url").alias("baseDomain"),
        F.col("parsed.title").alias("title"),
        meta_struct().alias("meta"),
        F.col("parsed.content").alias("content"),
        headers_struct().alias("headers"),
        F.col(visited_at).alias("lastVisited"),
        *more,
    )


def keyword_items(visited: DataFrame) -> DataFrame:
    """Stored keyword lists in long form."""
    return visited.select("url", F.posexplode("meta.keywords").alias("pos", "keyword")).select(
        "url", (F.col("pos") + 1).cast("int").alias("position"), "keyword"
    )


def page_keywords(parsed: DataFrame) -> DataFrame:
    """``(url, keywords)``: the last non-empty keywords meta tag, split on ','
    with each item stripped; NULL when the page has none."""
    return parsed.select("url", split_keywords(meta_value("keywords")).alias("keywords"))
