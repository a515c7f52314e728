"""Live HTTP fetching: a table of URLs in, the ``responses`` table out.

Every URL gets one GET with a crawler user agent and ``Accept: text/html``.
Failures are data, not exceptions: an HTTP error status keeps its status and
body, a connection failure is ``URLError``, a malformed URL ``InvalidURL``, a
URL that cannot be encoded ``UnicodeEncodeError``, a read that runs past the
timeout ``timeout``, and anything else is recorded under its exception name.

Work is spread with ``repartition(partitions, site, slot)``, where ``site`` is
the lower-cased host part of the URL and ``slot`` a hash of the URL modulo
``per_site``: at most ``per_site`` tasks ever talk to one site at a time, and a site holding a third of all URLs is still split over
``per_site`` tasks instead of landing in one.  A task takes its rows in
chunks of ``batch_rows``; within a chunk it fetches up to ``threads`` sites at
once, each site's URLs one after another, so a task never has two requests in
flight to one site.  Each chunk is emitted as one Arrow batch, so at most
``batch_rows`` bodies are held in memory at once.  Bodies are kept whole.

Fetching is a side effect: the result is checkpointed once into the session's
checkpoint folder, so later branches of a plan never fetch again.  Run these
jobs with ``spark.speculation`` off so no URL is fetched by two task attempts.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import re
import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telarana.functions.urls import url_authority

USER_AGENT = "telarana-crawler/1.0"
DEFAULT_TIMEOUT = 3.0
ALLOWED_SCHEMES = ("http", "https")

RESPONSE_FIELDS = T.StructType(
    [
        T.StructField("status", T.IntegerType()),
        T.StructField("charset", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("failure", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("fetchedAt", T.TimestampType()),
        T.StructField("finalUrl", T.StringType()),
        T.StructField("lastModified", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Response:
    """What an opener returns for a URL that answered."""

    status: int
    charset: str | None
    body: bytes
    final_url: str | None = None
    last_modified: str | None = None


# An opener fetches one URL within a timeout and returns a Response, or raises
# the urllib / http.client exception that describes the failure.
Opener = Callable[[str, float], Response]


def urllib_opener(url: str, timeout: float) -> Response:
    """Standard-library opener: one GET, redirects followed; the body is read
    whole."""
    scheme = url.split(":", 1)[0].lower() if ":" in url else ""
    if scheme not in ALLOWED_SCHEMES:
        raise http.client.InvalidURL(f"scheme not allowed: {url!r}")
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT, "Accept": "text/html"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            headers = reply.headers
            return Response(reply.status, headers.get_content_charset(), reply.read(), reply.url, headers.get("Last-Modified"))
    except urllib.error.HTTPError as err:
        body = err.read() if err.fp is not None else b""
        charset = err.headers.get_content_charset() if err.headers is not None else None
        return Response(err.code, charset, body)


def fetch_one(url: str, opener: Opener, timeout: float) -> tuple:
    """``(status, charset, body, failure, message, fetchedAt, finalUrl, lastModified)`` for one URL."""
    status = charset = body = failure = message = final_url = last_modified = None
    try:
        reply = opener(url, timeout)
        status, charset, body = int(reply.status), reply.charset, bytes(reply.body)
        final_url, last_modified = reply.final_url, reply.last_modified
    except urllib.error.HTTPError as err:
        status = int(err.code)
    except urllib.error.URLError as err:
        failure, message = "URLError", str(err.reason)
    except http.client.InvalidURL as err:
        failure, message = "InvalidURL", str(err)
    except UnicodeEncodeError as err:
        failure, message = "UnicodeEncodeError", str(err)
    except (TimeoutError, socket.timeout) as err:
        failure, message = "timeout", str(err) or "timed out"
    except Exception as err:  # any other failure is kept as a row named after it
        failure, message = type(err).__name__, str(err)
    done = _dt.datetime.now(_dt.timezone.utc)
    return status, charset, body, failure, message, done, final_url, last_modified


_AUTHORITY = re.compile(r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?")


def _site(url: str) -> str:
    """The URL's authority, lower-cased: the key requests are serialised on."""
    m = _AUTHORITY.match(url)
    return (m.group(1) or "").lower() if m else ""


def _fetch_batches(
    opener: Opener, timeout: float, batch_rows: int, threads: int, out_schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = out_schema.names

    def fetch_site(urls: list[str]) -> list[tuple]:
        return [fetch_one(u, opener, timeout) for u in urls]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                rows = batch.to_pylist()
                for start in range(0, len(rows), batch_rows):
                    chunk = rows[start : start + batch_rows]
                    by_site: dict[str, list[int]] = {}
                    for i, row in enumerate(chunk):
                        by_site.setdefault(_site(row["url"]), []).append(i)
                    fetched: list[tuple | None] = [None] * len(chunk)
                    groups = list(by_site.values())
                    results = pool.map(fetch_site, [[chunk[i]["url"] for i in g] for g in groups])
                    for group, answers in zip(groups, results):
                        for i, answer in zip(group, answers):
                            fetched[i] = answer
                    cols: dict[str, list] = {n: [] for n in names}
                    for row, answer in zip(chunk, fetched):
                        for n in batch.schema.names:
                            cols[n].append(row[n])
                        for n, v in zip(RESPONSE_FIELDS.names, answer):
                            cols[n].append(v)
                    yield pa.RecordBatch.from_pydict(cols, schema=out_schema)

    return run


def fetch_urls(
    urls: DataFrame,
    timeout: float = DEFAULT_TIMEOUT,
    partitions: int | None = None,
    opener: Opener | None = None,
    per_site: int = 4,
    batch_rows: int = 32,
    materialize: bool = True,
    threads: int = 8,
) -> DataFrame:
    """Fetch every row's ``url``; other input columns (such as ``depth``) are kept.

    Returns the input columns followed by ``status, charset, body, failure,
    message, fetchedAt, finalUrl, lastModified``: the address after redirects,
    and the header as sent.  ``partitions`` defaults to the shuffle partition
    count; ``opener`` defaults to :func:`urllib_opener`; ``threads`` is the
    number of sites a task fetches from at once.
    """
    if per_site < 1 or threads < 1 or batch_rows < 1:
        raise ValueError("per_site, threads and batch_rows must be >= 1")
    spark = urls.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    opener = opener or urllib_opener
    slot = F.pmod(F.xxhash64("url"), F.lit(per_site))
    spread = urls.repartition(partitions, F.lower(url_authority("url")), slot)
    out_struct = T.StructType(list(urls.schema.fields) + list(RESPONSE_FIELDS.fields))
    tz = spark.conf.get("spark.sql.session.timeZone")
    out_arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType, tz)) for f in out_struct.fields])
    fetched = spread.mapInArrow(_fetch_batches(opener, timeout, batch_rows, threads, out_arrow), out_struct)
    if materialize:
        fetched = fetched.checkpoint(eager=True)
    return fetched


def _arrow_type(dt: T.DataType, tz: str) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz=tz)
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    raise TypeError(f"fetch_urls cannot carry a column of type {dt.simpleString()}")


def _queue_batches(opener: Opener, timeout: float, batch_rows: int, out_schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [name for name in out_schema.names if name not in RESPONSE_FIELDS.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin, ended, done = None, 0, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["origin"] != origin:
                origin, ended = row["origin"], 0
            if ended >= row["left"]:
                continue
            answer = dict(zip(RESPONSE_FIELDS.names, fetch_one(row["url"], opener, timeout), strict=True))
            ended += answer["failure"] != "timeout"
            done.append({name: row[name] for name in names} | answer)
            if len(done) == batch_rows:
                yield pa.RecordBatch.from_pylist(done, schema=out_schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=out_schema)

    return run


class LiveFetcher:
    """A crawl fetcher that answers a selection ``(url, depth)`` over HTTP."""

    def __init__(self, timeout: float, partitions: int | None, opener: Opener | None, per_site: int, threads: int):
        self.timeout, self.partitions, self.opener, self.per_site, self.threads = timeout, partitions, opener, per_site, threads

    def __call__(self, selection: DataFrame) -> DataFrame:
        return fetch_urls(selection.select("url", "depth"), self.timeout, self.partitions, self.opener, self.per_site, threads=self.threads)

    def in_turn(self, selection: DataFrame, batch_rows: int = 32) -> DataFrame:
        """Responses to the URLs (url, depth, origin, left) that a queue per origin requests.

        A queue takes URLs by depth and URL, one after another, until ``left`` of them have ended
        other than in a timeout. So a site never gets more requests than its budget allows, and
        timeouts need no further Spark job.
        """
        spark = selection.sparkSession
        parts = self.partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        queues = selection.repartition(parts, "origin").sortWithinPartitions("origin", "depth", "url")
        out = T.StructType([selection.schema["url"], selection.schema["depth"], *RESPONSE_FIELDS.fields])
        zone = spark.conf.get("spark.sql.session.timeZone")
        arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType, zone)) for f in out.fields])
        return queues.mapInArrow(_queue_batches(self.opener or urllib_opener, self.timeout, batch_rows, arrow), out).checkpoint()


def live_fetcher(
    timeout: float = DEFAULT_TIMEOUT,
    partitions: int | None = None,
    opener: Opener | None = None,
    per_site: int = 4,
    threads: int = 8,
) -> LiveFetcher:
    """A crawl fetcher that answers a selection ``(url, depth)`` over HTTP."""
    return LiveFetcher(timeout, partitions, opener, per_site, threads)
