"""Declared schemas of the crawl tables.  Nothing is inferred from the data."""

from pyspark.sql import types as T

META_NAMES = ("keywords", "description", "author", "lang", "locality", "organization")
HEADING_LEVELS = (1, 2, 3, 4, 5, 6)

META = T.StructType(
    [T.StructField("keywords", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.StringType()) for name in META_NAMES[1:]]
)
HEADERS = T.StructType([T.StructField(f"h{i}", T.ArrayType(T.StringType())) for i in HEADING_LEVELS])

SEEDS = T.StructType([T.StructField("value", T.StringType())])

FRONTIER = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("baseDomain", T.BooleanType()),
    ]
)

VISITED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("baseDomain", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("meta", META),
        T.StructField("content", T.StringType()),
        T.StructField("headers", HEADERS),
        T.StructField("lastVisited", T.TimestampType()),
    ]
)

ERRORS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("baseDomain", T.BooleanType()),
        T.StructField("errorType", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("lastVisited", T.TimestampType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("charset", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("failure", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("fetchedAt", T.TimestampType()),
    ]
)

#: What each web address answers to one request.
WEB_RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("no_connection", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("stall_ms", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("query", T.StringType())]
)

POSTINGS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)

CRAWL_OUTPUT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("errorType", T.StringType()),
    ]
)

# Table name -> schema of the inputs a crawl reads.
TABLES = {
    "seed_list": SEEDS,
    "capture_log": RESPONSES,
    "crawl_frontier": FRONTIER,
    "visited_pages": VISITED,
    "crawl_errors": ERRORS,
    "search_requests": SEARCH_REQUESTS,
    "web_responses": WEB_RESPONSES,
}

# Error types a fetch can record, and the failure values of a capture.
ERROR_TYPES = ("HTTPError", "URLError", "InvalidURL", "UnicodeDecodeError", "UnicodeEncodeError")
FAILURES = ("timeout", "URLError", "InvalidURL", "UnicodeEncodeError")
