"""Decode response bytes by their declared charset, on the JVM.

Charset names are compared after stripping and lower-casing:

* ``utf-8``, ``utf8`` and a missing charset mean UTF-8;
* ``iso-8859-1``, ``latin1`` and ``latin-1`` mean ISO-8859-1;
* ``windows-1252`` and ``cp1252`` mean Windows-1252.

Any other name gives the error ``LookupError``.  Decoding is strict: a byte
sequence that is invalid in the charset gives ``UnicodeDecodeError``.  A UTF-8
byte-order mark is kept as U+FEFF.

UTF-8 is validated with ``is_valid_utf8``; ISO-8859-1 maps bytes to code
points; Windows-1252 is ISO-8859-1 with the 0x80-0x9F range remapped by
``translate`` and five undefined bytes rejected.  No row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telarana.functions.urls import strip_ws

UTF8_NAMES = ("utf-8", "utf8")
LATIN1_NAMES = ("iso-8859-1", "latin1", "latin-1")
CP1252_NAMES = ("windows-1252", "cp1252")


def _cp1252_tables() -> tuple[str, str, str]:
    """(source chars, target chars, undefined chars) for bytes 0x80-0x9F.

    Derived from the Python codec, so the table is the standard one.
    """
    src, dst, undefined = [], [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            undefined.append(chr(b))
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst), "".join(undefined)


CP1252_FROM, CP1252_TO, CP1252_UNDEFINED = _cp1252_tables()
_UNDEFINED_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in CP1252_UNDEFINED) + "]"


def charset_kind(charset) -> Column:
    """'utf-8', 'iso-8859-1', 'windows-1252', or NULL for an unknown name."""
    cs = F.col(charset) if isinstance(charset, str) else charset
    name = F.lower(strip_ws(cs))
    return (
        F.when(cs.isNull(), F.lit("utf-8"))
        .when(name.isin(*UTF8_NAMES), F.lit("utf-8"))
        .when(name.isin(*LATIN1_NAMES), F.lit("iso-8859-1"))
        .when(name.isin(*CP1252_NAMES), F.lit("windows-1252"))
    )


def decoded_text(body: Column, kind: Column) -> Column:
    """The body decoded as ``kind`` (see :func:`charset_kind`), or NULL when it
    is invalid in that charset or the charset is unknown."""
    as_utf8 = body.cast("string")
    as_latin1 = F.decode(body, "ISO-8859-1")
    return (
        F.when(kind == "utf-8", F.when(F.is_valid_utf8(as_utf8), as_utf8))
        .when(kind == "iso-8859-1", as_latin1)
        .when(
            kind == "windows-1252",
            F.when(~as_latin1.rlike(_UNDEFINED_CLASS), F.translate(as_latin1, CP1252_FROM, CP1252_TO)),
        )
    )


def decodable(body: Column, kind: Column) -> Column:
    """True when the body is valid in charset ``kind``, without building the
    decoded text (NULL for an unknown charset)."""
    return (
        F.when(kind == "utf-8", F.is_valid_utf8(body.cast("string")))
        .when(kind == "iso-8859-1", F.lit(True))
        .when(kind == "windows-1252", ~F.decode(body, "ISO-8859-1").rlike(_UNDEFINED_CLASS))
    )


def _decode_valid(body: Column, kind: Column) -> Column:
    """The decoded text of a body already known to be valid in ``kind``."""
    as_latin1 = F.decode(body, "ISO-8859-1")
    return (
        F.when(kind == "utf-8", body.cast("string"))
        .when(kind == "iso-8859-1", as_latin1)
        .when(kind == "windows-1252", F.translate(as_latin1, CP1252_FROM, CP1252_TO))
    )


def _error(kind: Column, text: Column) -> Column:
    return F.when(kind.isNull(), F.lit("LookupError")).when(text.isNull(), F.lit("UnicodeDecodeError"))


def _reason(kind: Column, text: Column, charset: Column) -> Column:
    return (
        F.when(kind.isNull(), F.concat(F.lit("unknown encoding: "), F.coalesce(strip_ws(charset), F.lit(""))))
        .when(text.isNull() & (kind == "utf-8"), F.lit("invalid utf-8 byte sequence"))
        .when(text.isNull(), F.lit("byte undefined in windows-1252"))
    )


def decode_text(body, charset) -> Column:
    """``struct<text string, error string, reason string>`` for a body column.

    A NULL body gives a NULL struct.  As one expression it decodes the body
    once per field; :func:`with_decoded_columns` decodes it once per row.
    """
    b = F.col(body) if isinstance(body, str) else body
    cs = F.col(charset) if isinstance(charset, str) else charset
    kind = charset_kind(cs)
    text = decoded_text(b, kind)
    return F.when(
        b.isNotNull(),
        F.struct(text.alias("text"), _error(kind, text).alias("error"), _reason(kind, text, cs).alias("reason")),
    )


def with_decoded_columns(df: DataFrame, body: str = "body", charset: str = "charset") -> DataFrame:
    """Add ``text``, ``decode_error`` and ``decode_reason`` (all NULL for a NULL body).

    The charset kind and the validity of the body are computed in their own
    projections, and errors are derived from the validity, not from the text.
    The optimizer keeps a projection apart when merging it would repeat a
    costly expression, and a filter on the outcome pushed below them carries
    only the validity check, so each body's text is built once.
    """
    kind, ok, b = F.col("_kind"), F.col("_ok"), F.col(body)
    staged = df.withColumn("_kind", charset_kind(F.col(charset)))
    staged = staged.withColumn("_ok", F.when(b.isNotNull(), decodable(b, kind)))
    valid_text = F.when(ok, F.lit(""))  # NULL exactly where the text is NULL
    return staged.select(
        *[c for c in df.columns],
        F.when(ok, _decode_valid(b, kind)).alias("text"),
        F.when(b.isNotNull(), _error(kind, valid_text)).alias("decode_error"),
        F.when(b.isNotNull(), _reason(kind, valid_text, F.col(charset))).alias("decode_reason"),
    )
