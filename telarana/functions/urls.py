"""URL parts as Column expressions.

A URL is split in the generic URI shape (RFC 3986): an optional scheme (a
letter, then letters, digits, ``+``, ``.`` or ``-``, ended by ``:``), an
optional authority after ``//`` up to the next ``/``, ``?`` or ``#``, and the
path up to ``?`` or ``#``.  URLs are never normalised: the origin keeps the
authority as written and only lower-cases the scheme.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
AUTHORITY_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
# A root has an empty path or "/", optionally followed by ";" parameters
# without another "/"; query and fragment do not matter.
ROOT_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?/?(?:;[^/?#]*)?(?:[?#].*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_scheme(url) -> Column:
    return F.regexp_extract(_col(url), SCHEME_RE, 1)


def url_authority(url) -> Column:
    return F.regexp_extract(_col(url), AUTHORITY_RE, 1)


def url_origin(url) -> Column:
    """``lower(scheme) + '://' + authority``; '://' when both are missing."""
    u = _col(url)
    return F.concat(F.lower(url_scheme(u)), F.lit("://"), url_authority(u))


def url_is_root(url) -> Column:
    """True when the path is '' or '/', with optional ';' parameters."""
    return F.regexp_like(_col(url), F.lit("(?s)" + ROOT_RE))


# White space as Python's ``str.strip`` sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_RE = rf"(?U)^{_WS}+|{_WS}+\z"


def strip_ws(text) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(text), STRIP_RE, "")
