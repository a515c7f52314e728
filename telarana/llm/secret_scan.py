"""Find secrets in texts: strict patterns, and strings near words such as ``token`` that nothing else explains.

A password or key is new to its surroundings. So each candidate is measured by its novelty: the bytes
that it adds to the compressed text around it, when the compressor also knows the identifiers that
the corpus uses most. Known words, repeated values and names built from known parts add few bytes;
random strings add nearly one byte per character.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

#: Strict patterns, each with the group that must be long and its least length. The first is for folded texts.
STRICT = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 2, 12),
    # Of a run of letters that is too short, no later part is long enough either.
    (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)

#: Words after which a secret may follow on the same line, in folded texts.
_CUES = re.compile(r"pass(?:word|wd|phrase|code)|pwd|secret|token|api.?key|access.?key|private.?key|credentials?|bearer|authorization")
LEAST_LENGTH = 12
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=!@#$%^&*~.-]{{{LEAST_LENGTH},}}")

#: Characters after a cue in which a candidate must start, and characters of context on each side of it.
REACH = 48
CONTEXT = 256

#: Compressed bytes per character from which a candidate counts as new.
NOVELTY = 0.75

#: Identifiers in the dictionary of the compressor, and how often each must occur. Parts of a secret
#: are no identifiers: they stand beside digits, and are rare.
IDENTIFIERS = 4096
LEAST_COUNT = 5

SPANS = "array<struct<start long, kind int, end long>>"


@dataclass(frozen=True)
class Identifiers:
    """Frequent identifiers of a corpus, as the content of a compression dictionary."""

    content: bytes = field(repr=False)


def frequent_identifiers(docs: DataFrame, limit: int = IDENTIFIERS) -> Identifiers:
    """The ``limit`` lower-cased identifiers of six letters or more that occur most in all texts, most frequent last."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z_0-9])([a-z_]{6,40}+)(?![a-z_0-9])"), 1)).alias("name"))
    top = found.groupBy("name").count().filter(F.col("count") >= LEAST_COUNT).orderBy(F.desc("count"), "name").limit(limit).collect()
    # The compressor reaches the end of its dictionary with the shortest references.
    return Identifiers(" ".join(row.name for row in reversed(top)).encode())


class NoveltyMeter:
    """Measures how many compressed bytes a string adds to its surroundings."""

    def __init__(self, identifiers: Identifiers):
        known = {}
        # The library takes a dictionary of eight bytes or more.
        if len(identifiers.content) >= 8:
            known["dict_data"] = zstandard.ZstdCompressionDict(identifiers.content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known["dict_data"].precompute_compress(level=9)
        else:
            known["level"] = 9
        self._compressor = zstandard.ZstdCompressor(**known)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.lower().encode()))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Bytes per character that the span adds to the text around it."""
        around = text[max(0, start - CONTEXT) : start] + "\n" + text[end : end + CONTEXT] + "\n"
        return (self._size(around + text[start:end]) - self._size(around)) / (end - start)


def folded(text: str) -> str:
    """The text with A to Z in lower case and all characters in their places.

    Patterns that ignore case try every place of a text, which takes several times as long.
    """
    return text.encode().lower().decode()


def _strict_spans(text: str, in_lower: str) -> list[tuple[int, int, int]]:
    return [
        (match.start(), kind, match.end())
        for kind, (pattern, group, least) in enumerate(STRICT)
        for match in pattern.finditer(in_lower if KINDS[kind] == "assign" else text)
        if match.end(group) - match.start(group) >= least
    ]


def _is_mixed(value: str) -> bool:
    """Whether a string mixes letters with digits or cases, as generated secrets do."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value) or value.lower() != value != value.upper()


def secret_spans(text: str, meter: NoveltyMeter) -> list[tuple[int, int, int]]:
    """Spans (start, place of the kind in ``KINDS``, end) of a text, in this order."""
    in_lower = folded(text)
    spans = _strict_spans(text, in_lower)
    taken = sorted((start, end) for start, _, end in spans)
    added, done, at = [], 0, 0
    for cue in _CUES.finditer(in_lower):
        line_end = text.find("\n", cue.end(), cue.end() + REACH)
        last = line_end if line_end >= 0 else cue.end() + REACH
        done = max(done, cue.end())
        while begun := _CANDIDATE.search(text, done, last + LEAST_LENGTH - 1):
            found = _CANDIDATE.match(text, begun.start())
            done = found.end()
            while at < len(taken) and taken[at][1] <= found.start():
                at += 1
            if at < len(taken) and taken[at][0] < found.end():
                continue
            if _is_mixed(found.group()) and meter.novelty(text, found.start(), found.end()) >= NOVELTY:
                added.append((found.start(), KINDS.index("novel"), found.end()))
    return sorted(spans + added)


_METERS: dict[Identifiers, NoveltyMeter] = {}


def _meter(identifiers: Identifiers) -> NoveltyMeter:
    """The meter of a dictionary, kept for later tasks of this process."""
    if identifiers not in _METERS:
        _METERS.clear()
        _METERS[identifiers] = NoveltyMeter(identifiers)
    return _METERS[identifiers]


def find_secrets(docs: DataFrame, identifiers: Identifiers | None = None) -> DataFrame:
    """``docs`` (text, ...) with ``spans``, an array of (start, place of the kind in ``KINDS``, end).

    Starts and ends count characters; ends are exclusive. Spans are in order of their starts and
    kinds. Strict matches of different kinds may overlap; a string of kind ``novel`` overlaps none of
    them. Equal texts have equal spans. A null or empty text has none. An empty table gives an empty
    table. A column ``spans`` is replaced, other columns stay. Without ``identifiers``, those of
    ``docs`` are counted first.
    """
    known = identifiers or frequent_identifiers(docs)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        meter = _meter(known)
        rows = [[dict(zip(("start", "kind", "end"), span, strict=True)) for span in secret_spans(text.as_py() or "", meter)] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])))

    return docs.withColumn("spans", spans("text"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
