"""Tokenise HTML pages once, in Arrow batches, into a struct of page parts.

The tokeniser builds no tree. It keeps the little state a browser would need for the parts we read:

* ``script`` and ``style`` are raw text and never yield text, tags or links;
  ``title`` and ``textarea`` are escapable raw text (character references are
  decoded, markup is not parsed).
* A text node is the run of characters between two tags or comments; each node
  is stripped and empty nodes are dropped, so ``a<b>b</b>`` reads ``a b``.
* The body starts at ``<body>``. Without that tag it starts at the first content
  that cannot live in the head (a non-head start tag or non-blank text).
  Closing tags are optional. A page with no body content falls back to the whole
  document's text.
* An ``h1``..``h6`` element ends at any heading end tag, at the next heading
  start tag, or with an element around it.  Heading text is kept apart from the
  body text, and anchors inside headings are not links.
* Of repeated attributes the first wins.  ``meta`` elements are kept when they
  have a ``name`` and a non-empty ``content``.

Everything after tokenising (meta pivots, link filters, keyword splits, long
forms) is done with Column expressions on the returned struct.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

_HEADINGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
# Start tags that a browser files into <head>; any other start tag opens the body.
_HEAD_TAGS = frozenset(
    {"html", "title", "meta", "link", "base", "script", "style", "basefont", "bgsound", "template", "head", "noscript"}
)
_RAW_TEXT = ("script", "style")
_ESCAPABLE_RAW_TEXT = ("title", "textarea")
_ASCII_WS = " \t\n\f\r"

PARSED_TYPE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField(
            "metas",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("content", T.StringType())])),
        ),
        T.StructField(
            "headings",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("level", T.IntegerType()),
                        T.StructField("position", T.IntegerType()),
                        T.StructField("text", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("content", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
)

_ARROW_TYPE = pa.struct(
    [
        ("title", pa.string()),
        ("metas", pa.list_(pa.struct([("name", pa.string()), ("content", pa.string())]))),
        ("headings", pa.list_(pa.struct([("level", pa.int32()), ("position", pa.int32()), ("text", pa.string())]))),
        ("content", pa.string()),
        ("links", pa.list_(pa.string())),
    ]
)

#: Pages that are parsed and handed back together.
PAGES_AT_A_TIME = 64

#: Elements that a browser may reopen after a misplaced end tag, so their end tags end no heading.
_FORMATTING = frozenset("a b big code em font i nobr p s small strike strong tt u".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TAG_NAME = re.compile(r"[A-Za-z][^\t\n\r\f />]*")
_ATTRIBUTE = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)?))?")
_TAG_END = re.compile(r"[^>]*>?")
_COMMENT_END = re.compile(r"--!?>|\Z")


#: Character references in attributes.
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?![=;]))))")


def _attribute_value(text):
    """Decode character references. A name without a semicolon that goes on, or is followed by ``=``, is a parameter."""
    return _REFERENCE.sub(lambda found: unescape(found[0]) if found[1] is None else html5.get(found[1], found[0]), text)


class _OpenElements:
    """Open elements by nesting. Each is added and removed once, so the time grows with the page."""

    def __init__(self):
        self.names = []
        self.counts = {}

    def __contains__(self, name):
        return self.counts.get(name, 0) > 0

    def add(self, name):
        self.names.append(name)
        self.counts[name] = self.counts.get(name, 0) + 1

    def close(self, name):
        """Remove the innermost element of a name and all elements in it."""
        last = None
        while last != name:
            last = self.names.pop()
            self.counts[last] -= 1

    def clear(self):
        self.names.clear()
        self.counts.clear()


class PageTokenizer:
    """Collect title, metas, headings, body text and absolute links of one page.

    Any text is read to its end. A tag or comment that is not closed runs to the end of the page,
    and an unknown declaration is a comment.
    """

    def __init__(self):
        self.title = None
        self.title_seen = False
        self.raw = None  # name of the raw-text element we are inside, if any
        self.heading = None  # [level, parts] of the open heading
        self.levels = [0] * 7
        self.headings = []
        self.open = _OpenElements()  # elements around the open heading or the current place
        self.inside = _OpenElements()  # elements opened in the open heading
        self.body_started = False
        self.body_tag = False
        self.body_parts = []
        self.doc_parts = []
        self.metas = []
        self.links = []

    def read(self, page):
        """Tokenise a page and return its parts."""
        at = 0
        while at < len(page):
            sign = page.find("<", at)
            if sign < 0:
                sign = len(page)
            name = _TAG_NAME.match(page, sign + 2 if page.startswith("</", sign) else sign + 1)
            while sign < len(page) and name is None and page[sign + 1 : sign + 2] not in ("!", "?", "/"):
                # A sign before anything else is text.
                sign = page.find("<", sign + 1)
                sign = len(page) if sign < 0 else sign
                name = _TAG_NAME.match(page, sign + 2 if page.startswith("</", sign) else sign + 1)
            if sign > at:
                self._text(page[at:sign])
            if sign == len(page):
                break
            if name is None:
                at = _COMMENT_END.search(page, sign + 2).end() if page.startswith("<!--", sign) else _TAG_END.match(page, sign).end()
            elif page.startswith("</", sign):
                at = _TAG_END.match(page, name.end()).end()
                self._end(name[0].lower())
            else:
                at = self._start_tag(page, name)
        self._close_heading()
        return {
            "title": (self.title or None) if self.title_seen else "",
            "metas": self.metas,
            "headings": self.headings,
            "content": " ".join(self.body_parts if self.body_started else self.doc_parts),
            "links": self.links,
        }

    def _start_tag(self, page, name):
        """Read a start tag, and the text of an element that holds no tags. Returns the place after it."""
        attrs, at = {}, name.end()
        while found := _ATTRIBUTE.match(page, at):
            value = next((group for group in found.groups()[1:] if group is not None), "")
            attrs.setdefault(found[1].lower(), _attribute_value(value))
            at = found.end()
        at = _TAG_END.match(page, at).end()
        if page[at - 1] != ">":
            return len(page)
        tag = name[0].lower()
        self._start(tag, attrs)
        if tag in _RAW_TEXT or tag in _ESCAPABLE_RAW_TEXT:
            end = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(page, at).start()
            if tag in _ESCAPABLE_RAW_TEXT:
                if tag == "title" and not self.title_seen:
                    self.title_seen, self.title = True, unescape(page[at:end])
                self.raw = tag
                self._text(page[at:end])
                self.raw = None
            return _TAG_END.match(page, end).end()
        return at

    # -- text -------------------------------------------------------------
    def _text(self, text):
        text = unescape(text)
        piece = text.strip()
        if self.heading is not None:
            if piece:
                self.heading[1].append(piece)
            return
        if self.raw != "title" and not self.body_started and text.strip(_ASCII_WS) and "noscript" not in self.open:
            self.body_started = True
        if piece:
            self.doc_parts.append(piece)
            if self.body_started:
                self.body_parts.append(piece)

    # -- headings ---------------------------------------------------------
    def _close_heading(self):
        if self.heading is None:
            return
        level, parts = self.heading
        self.levels[level] += 1
        self.headings.append({"level": level, "position": self.levels[level], "text": " ".join(parts)})
        self.heading = None
        self.inside.clear()

    # -- tags -------------------------------------------------------------
    def _start(self, tag, attrs):
        level = _HEADINGS.get(tag)
        in_head = not self.body_started and "noscript" in self.open
        if level is not None:
            self.body_started = True
            self._close_heading()
            self.heading = [level, []]
            return
        if tag == "body" and not self.body_tag:
            # Text before the body tag is not part of the body.
            self.body_tag = self.body_started = True
            self.body_parts.clear()
        elif tag not in _HEAD_TAGS and not in_head:
            self.body_started = True
        if tag == "meta":
            if attrs.get("name") is not None and attrs.get("content"):
                self.metas.append({"name": attrs["name"].lower(), "content": attrs["content"]})
        elif tag == "a" and self.heading is None and attrs.get("href", "").startswith(("http://", "https://")):
            self.links.append(attrs["href"])
        if tag not in _VOID and tag not in _RAW_TEXT and tag not in _ESCAPABLE_RAW_TEXT and tag not in _FORMATTING:
            (self.open if self.heading is None else self.inside).add(tag)

    def _end(self, tag):
        if tag in _HEADINGS:
            self._close_heading()
        elif tag in self.inside:
            self.inside.close(tag)
        elif tag in self.open:
            # The end of an element around a heading also ends the heading.
            self._close_heading()
            self.open.close(tag)


def parse_page(text: str | None) -> dict | None:
    """Tokenise one page; None for a NULL text."""
    return None if text is None else PageTokenizer().read(text)


def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One ``PARSED_TYPE`` struct per page text, in batches of a few pages.

    Parsed pages take several times the memory of their texts, so only a few exist at a time.
    """
    for texts in batches:
        for first in range(0, len(texts), PAGES_AT_A_TIME):
            yield pa.array([parse_page(t) for t in texts.slice(first, PAGES_AT_A_TIME).to_pylist()], type=_ARROW_TYPE)


@arrow_udf(PARSED_TYPE)
def parse_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One ``PARSED_TYPE`` struct per page text."""
    return parse_batches(batches)


def _ship_by_value() -> None:
    """Pickle this module with the UDF so workers need not import the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
