"""Recorded captures: newest capture per URL, decoding and outcome routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telarana.functions.decode import with_decoded_columns
from telarana.functions.urls import url_is_root

CAPTURE_COLUMNS = ("url", "status", "charset", "body", "failure", "message", "fetchedAt")


def capture_fingerprint() -> F.Column:
    """A 64-bit fingerprint of a capture's content, used to break ties between
    distinct captures with the same ``fetchedAt`` deterministically."""
    return F.xxhash64("status", "charset", "body", "failure", "message")


def newest_captures(captures: DataFrame) -> DataFrame:
    """One row per URL: its newest capture by ``fetchedAt``.

    ``max_by`` aggregates partially on the map side, so exact replays and
    repeated captures of a hot URL collapse before the shuffle.
    """
    value = F.struct(*[F.col(c) for c in CAPTURE_COLUMNS if c != "url"])
    order = F.struct(F.col("fetchedAt"), capture_fingerprint())
    return (
        captures.groupBy("url")
        .agg(F.max_by(value, order).alias("c"))
        .select("url", *[F.col(f"c.{c}").alias(c) for c in CAPTURE_COLUMNS if c != "url"])
    )


def with_decoded(captures: DataFrame) -> DataFrame:
    """Add ``text``, ``decode_error`` and ``decode_reason`` decoded on the JVM,
    each body once."""
    return with_decoded_columns(captures)


def decode_body(captures: DataFrame) -> DataFrame:
    """Body bytes -> text by header charset; one row per capture with a body."""
    return (
        with_decoded(captures.where(F.col("body").isNotNull()))
        .select("url", "fetchedAt", "text", F.col("decode_error").alias("error"))
    )


def classify(captures: DataFrame) -> DataFrame:
    """Add ``outcome`` ('success', 'error', 'timeout'), ``errorType``, ``errorMessage``
    and the decoded ``text`` (a NULL body decodes as '').

    The first rule that applies decides: a timeout; another recorded failure;
    an HTTP status outside 200-299; a body that does not decode; else success.
    """
    df = with_decoded(captures)
    failure = F.col("failure")
    bad_status = F.coalesce((F.col("status") < 200) | (F.col("status") >= 300), F.lit(False))
    outcome = (
        F.when(failure == "timeout", F.lit("timeout"))
        .when(failure.isNotNull(), F.lit("error"))
        .when(bad_status, F.lit("error"))
        .when(F.col("decode_error").isNotNull(), F.lit("error"))
        .otherwise(F.lit("success"))
    )
    error_type = (
        F.when(failure == "timeout", F.lit(None).cast("string"))
        .when(failure.isNotNull(), failure)
        .when(bad_status, F.lit("HTTPError"))
        .when(F.col("decode_error").isNotNull(), F.col("decode_error"))
    )
    message = (
        F.when(failure == "timeout", F.lit(None).cast("string"))
        .when(failure.isNotNull(), F.col("message"))
        .when(bad_status, F.col("status").cast("string"))
        .when(F.col("decode_error").isNotNull(), F.col("decode_reason"))
    )
    return df.select(
        *[c for c in df.columns if c not in ("text", "decode_error", "decode_reason")],
        outcome.alias("outcome"),
        error_type.alias("errorType"),
        message.alias("errorMessage"),
        F.when(outcome == "success", F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )


def route_outcomes(captures: DataFrame) -> DataFrame:
    """Every capture classified as success, typed error (with message) or timeout."""
    return classify(captures).select(
        "url", "fetchedAt", "outcome", "errorType", F.col("errorMessage").alias("message")
    )


def error_records(classified: DataFrame) -> DataFrame:
    """Error-table rows for classified captures whose outcome is an error."""
    return classified.where(F.col("outcome") == "error").select(
        "url",
        url_is_root("url").alias("baseDomain"),
        "errorType",
        F.col("errorMessage").alias("message"),
        F.col("fetchedAt").alias("lastVisited"),
    )


def successful_pages(captures: DataFrame) -> DataFrame:
    """``(url, fetchedAt, text)`` of every URL whose newest capture succeeded."""
    return (
        classify(newest_captures(captures))
        .where(F.col("outcome") == "success")
        .select("url", "fetchedAt", "text")
    )


def fetch_recorded(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Answer requested URLs from recorded captures.

    The newest capture of each requested URL is returned unchanged; a URL with
    no capture is answered as HTTP 404 with NULL body.  Captures are reduced to
    the requested URLs with a semi-join before the per-URL aggregation, so
    only the needed captures are shuffled.
    """
    wanted = requests.select("url").distinct()
    relevant = captures.join(wanted, "url", "left_semi")
    newest = newest_captures(relevant).withColumn("_captured", F.lit(True))
    return wanted.join(newest, "url", "left").select(
        "url",
        F.when(F.col("_captured").isNull(), F.lit(404)).otherwise(F.col("status")).cast("int").alias("status"),
        "charset",
        "body",
        "failure",
        "message",
        "fetchedAt",
    )
