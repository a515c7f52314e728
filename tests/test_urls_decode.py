"""URL parts and charset decoding."""

import codecs

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telarana.functions.decode import decode_text
from telarana.functions.urls import strip_ws, url_is_root, url_origin

URL_CASES = [
    ("http://a.com", "http://a.com", True),
    ("http://a.com/", "http://a.com", True),
    ("http://a.com?x=1", "http://a.com", True),
    ("http://a.com/#top", "http://a.com", True),
    ("http://a.com/;s=1", "http://a.com", True),
    ("http://a.com//", "http://a.com", False),
    ("http://a.com/index.html", "http://a.com", False),
    ("http://a.com/a b", "http://a.com", False),
    ("HTTP://A.com:80/x", "http://A.com:80", False),
    ("https://u:p@a.com:8443/x", "https://u:p@a.com:8443", False),
    ("a.com", "://", False),
    ("", "://", True),
    ("http://a.com/x\n", "http://a.com", False),
]


def test_url_origin_and_root(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "url string")
    got = {r.url: (r.origin, r.root) for r in df.select("url", url_origin("url").alias("origin"), url_is_root("url").alias("root")).collect()}
    for url, origin, root in URL_CASES:
        assert got[url] == (origin, root), url


def test_strip_matches_python(spark):
    samples = [" a ", "\ta\r\n", "　x ", "\x1cx\x1f", "a b", "", "​z"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [s.strip() for s in samples]


def _python_decode(body, charset):
    if body is None:
        return None
    name = None if charset is None else charset.strip().lower()
    codec = {None: "utf-8", "utf-8": "utf-8", "utf8": "utf-8", "iso-8859-1": "latin-1", "latin1": "latin-1",
             "latin-1": "latin-1", "windows-1252": "cp1252", "cp1252": "cp1252"}.get(name, "?")
    if codec == "?":
        return (None, "LookupError")
    try:
        return (codecs.decode(body, codec), None)
    except UnicodeDecodeError:
        return (None, "UnicodeDecodeError")


def _spark_decode(spark, rows):
    df = spark.createDataFrame(rows, "body binary, charset string")
    out = df.select(decode_text("body", "charset").alias("d")).collect()
    return [None if r.d is None else (r.d.text, r.d.error) for r in out]


def test_decode_cases(spark):
    rows = [
        (bytearray(b"\xe9 "), None),
        (bytearray(b"\xe9 "), "iso-8859-1"),
        (bytearray(b"\xef\xbb\xbfhola"), "UTF-8"),
        (bytearray(b""), "utf8"),
        (bytearray(b"\x80\x9f"), " Windows-1252 "),
        (bytearray(b"\x81"), "cp1252"),
        (bytearray(b"abc"), "x-mac-desconocido"),
        (None, "utf-8"),
    ]
    assert _spark_decode(spark, rows) == [_python_decode(None if b is None else bytes(b), c) for b, c in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=12), st.sampled_from(["utf-8", "latin1", "cp1252", None])), min_size=1, max_size=30))
def test_decode_agrees_with_python_codecs(spark, rows):
    data = [(bytearray(b), c) for b, c in rows]
    assert _spark_decode(spark, data) == [_python_decode(b, c) for b, c in rows]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staged_decoding_equals_single_expression(spark, request, which):
    from telarana.functions.decode import with_decoded_columns
    from telarana.sources.tables import read_table

    captures = read_table(spark, request.getfixturevalue(which), "capture_log")
    one = captures.select("url", "fetchedAt", "body", decode_text("body", "charset").alias("d")).select(
        "url", "fetchedAt", "body", "d.text", "d.error", "d.reason"
    )
    staged = with_decoded_columns(captures).select("url", "fetchedAt", "body", "text", "decode_error", "decode_reason")
    assert one.exceptAll(staged).isEmpty() and staged.exceptAll(one).isEmpty()
