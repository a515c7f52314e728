"""Answer requests from a table of recorded web addresses, redirects included.

The table holds what each address answers to one request (see ``schemas.WEB_RESPONSES``). Requests are
answered as :func:`telarana.sources.http.fetch_urls` would answer them over the network: redirects are
followed for up to ``MAX_REDIRECTS`` steps, and a longer chain or a circle ends as the HTTP error of its
last step. An address without a row cannot be reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.functions.urls import url_origin

MAX_REDIRECTS = 10
REDIRECTS = (301, 302, 303, 307, 308)

_HTTP_DATE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT$"


def http_date(text: Column) -> Column:
    """The time of an HTTP date such as ``Sun, 01 Mar 2026 08:00:00 GMT``; null for any other text."""
    return F.try_to_timestamp(F.concat(F.nullif(F.regexp_extract(text, _HTTP_DATE, 1), F.lit("")), F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z"))


def header_charset(content_type: Column) -> Column:
    """The charset of a ``Content-Type`` header in lower case, or null."""
    return F.nullif(F.lower(F.regexp_extract(content_type, r"""(?i);\s*charset\s*=\s*["']?([^"';\s]+)""", 1)), F.lit(""))


def _address(url: Column) -> Column:
    """What is requested for a URL: fragments are not sent."""
    return F.regexp_replace(url, "(?s)#.*", "")


def _ends(web: DataFrame) -> DataFrame:
    """Where each redirecting address leads: ``(start, end, waited)``, with the longest wait on the way."""
    target = F.when(F.col("location").startswith("/"), F.concat(url_origin("url"), "location")).otherwise(F.regexp_replace("location", r"^(https?://[^/?#]+)$", "$1/"))
    hops = web.where(F.col("status").isin(*REDIRECTS) & F.col("location").isNotNull())
    hops = hops.select(F.col("url").alias("end"), _address(target).alias("next"), F.col("stall_ms").alias("wait")).checkpoint()
    ends = hops.select(F.col("end").alias("start"), F.col("next").alias("end"), F.col("wait").alias("waited"), F.lit(True).alias("moving"))
    for _ in range(MAX_REDIRECTS - 1):
        followed = ends.join(hops, "end", "left")
        ends = followed.select("start", F.coalesce("next", "end").alias("end"), F.greatest("waited", "wait").alias("waited"))
    return ends.select("start", "end", "waited").checkpoint()


def answer_recorded(urls: DataFrame, web: DataFrame, timeout: float = 3.0) -> DataFrame:
    """``urls`` (url, ...) with the answer to each: ``status, charset, body, failure, message, fetchedAt, finalUrl, lastModified``."""
    asked = urls.withColumn("start", _address(F.col("url"))).join(_ends(web), "start", "left").withColumn("end", F.coalesce("end", "start"))
    answers = web.withColumnRenamed("url", "end").withColumn("found", F.lit(True))
    late = F.greatest(F.coalesce("waited", F.lit(0)), F.coalesce("stall_ms", F.lit(0))) > timeout * 1000
    reason = F.when(F.col("found").isNull(), F.lit("address not recorded")).otherwise(F.col("no_connection"))
    failure = F.when(reason.isNotNull(), F.lit("URLError")).when(late, F.lit("timeout"))
    given = lambda value: F.when(failure.isNull(), value)
    return asked.join(answers, "end", "left").select(
        *urls.columns,
        given(F.col("status")).cast("int").alias("status"),
        given(header_charset(F.col("content_type"))).alias("charset"),
        given(F.col("body")).alias("body"),
        failure.alias("failure"),
        F.when(reason.isNotNull(), reason).when(late, F.lit("timed out")).alias("message"),
        F.current_timestamp().alias("fetchedAt"),
        given(F.col("end")).alias("finalUrl"),
        given(F.col("last_modified")).alias("lastModified"),
    )


class RecordedWeb:
    """A crawl fetcher over recorded addresses."""

    def __init__(self, web: DataFrame, timeout: float = 3.0):
        self.web, self.timeout = web, timeout

    def __call__(self, selection: DataFrame) -> DataFrame:
        return answer_recorded(selection.select("url", "depth"), self.web, self.timeout)

    def in_turn(self, selection: DataFrame) -> DataFrame:
        """Answers to the URLs (url, depth, origin, left) that a queue per origin requests.

        A queue takes URLs by depth and URL until ``left`` of them have ended other than in a timeout.
        """
        answered = answer_recorded(selection, self.web, self.timeout)
        before = Window.partitionBy("origin").orderBy("depth", "url").rowsBetween(Window.unboundedPreceding, -1)
        ended = F.coalesce(F.sum((~F.col("failure").eqNullSafe("timeout")).cast("int")).over(before), F.lit(0))
        return answered.withColumn("ended", ended).where(F.col("ended") < F.col("left")).drop("ended", "origin", "left")
