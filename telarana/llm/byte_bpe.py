"""Byte-level byte-pair encoding of whole texts, and decoding.

A piece of text is covered with tokens from left to right, longest match first. Two neighbouring
tokens are compatible when merging their bytes by rank would leave the boundary between them. Where
a token is not compatible with the one before it, a shorter one is tried, and where none is left, the
one before is taken back. No position is tried again after it has failed, so the time grows with the
length of the piece. The first cover found is the one that merging by rank gives.

Matches come from an Aho-Corasick automaton over strings, in which each byte stands as the Latin-1
character of the same number.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces of text that a worker process remembers as new ones before it forgets those not used since,
#: and the same for token pairs. Longer pieces are never remembered, so these numbers bound the memory.
REMEMBERED = 1 << 18
REMEMBERED_CHARS = 48

#: A space after white space belongs to a longer run, which must not be cut before it.
_LONG_BLANK = re.compile(r"\s ")


@dataclass(frozen=True)
class BpeFile:
    """Ranks of all tokens (``base64 rank`` per line) and the pattern whose matches are encoded separately."""

    ranks: bytes = field(repr=False)
    pattern: str

    @classmethod
    def read(cls, path: str, pattern: str) -> BpeFile:
        with open(path, "rb") as file:
            return cls(file.read(), pattern)


class ByteBpe:
    """Encodes texts by ranks and decodes ids."""

    def __init__(self, file: BpeFile):
        lines = (line.split() for line in file.ranks.splitlines() if line)
        ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.rank_of = dict(sorted(ranks.items(), key=lambda item: item[1]))
        self.token_of = {rank: token for token, rank in self.rank_of.items()}
        self.lengths = {rank: len(token) for rank, token in self.token_of.items()}
        self.bytes_of = {rank: token.encode("latin-1") for rank, token in self.token_of.items()}
        self.pieces = regex.compile(file.pattern)
        self.halves: dict[int, tuple[int, int]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        self.tokens = ahocorasick.Automaton()
        self._learn_merges()
        self.tokens.make_automaton()
        self.shorter = {rank: self._longest_start(token) for token, rank in self.tokens.items()}

    def _learn_merges(self) -> None:
        """Find, in order of rank, the last merge that makes each token.

        A token that merging never makes has no such merge. It is found only as a whole piece.
        """
        for token, rank in self.rank_of.items():
            if len(token) > 1:
                cuts = ((self.rank_of.get(token[:k]), self.rank_of.get(token[k:])) for k in range(1, len(token)))
                earlier = (pair for pair in cuts if None not in pair and max(pair) < rank)
                merge = next((pair for pair in earlier if self._leaves_boundary(*pair, rank)), None)
                if merge is None:
                    continue
                self.halves[rank] = merge
            self.tokens.add_word(token, rank)

    def _longest_start(self, token: str) -> int | None:
        """The longest shorter token that the token starts with."""
        starts = (token[:k] for k in range(len(token) - 1, 0, -1))
        return next((self.rank_of[start] for start in starts if start in self.tokens), None)

    def _leaves_boundary(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge of a rank below ``limit`` joins the two tokens across their boundary.

        Merges are undone from the highest rank down, on the sides that touch the boundary. The
        tokens that then touch must not merge earlier than the merge undone last.
        """
        while True:
            joined = self.rank_of.get(self.token_of[left] + self.token_of[right])
            if joined is not None and joined < limit:
                return False
            # The side merged last is undone first; single bytes cannot be undone.
            undo_left = left in self.halves and (right not in self.halves or left > right)
            if undo_left:
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # Of equal merges the left one happens first, so a right one loses a tie.
                limit, right = right + 1, self.halves[right][0]
            else:
                return True

    def _fits(self, left: int, right: int) -> bool:
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        fits = self.compatible[left, right] = self._leaves_boundary(left, right, len(self.rank_of) + 1)
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the pattern, given as Latin-1 characters for its bytes."""
        if piece in self.rank_of:
            return [self.rank_of[piece]]
        lengths, shorter, compatible, size = self.lengths, self.shorter, self.compatible, len(piece)
        longest = [0] * (size + 1)
        for end, rank in self.tokens.iter(piece):
            # Matches come by their ends, so the longest one from a start comes last.
            longest[end - lengths[rank] + 1] = rank
        ids: list[int] = []
        failed = bytearray(size + 1)
        at, token, before = 0, longest[0], None
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if not failed[end]:
                    if before is None:
                        break
                    fits = compatible.get((before, token))
                    if fits or fits is None and self._fits(before, token):
                        break
                token = shorter[token]
            if token is not None:
                ids.append(token)
                at, before, token = end, token, longest[end]
            else:
                failed[at] = 1
                token = ids.pop()
                at -= lengths[token]
                before = ids[-1] if ids else None
        return ids

    def _encode_match(self, match: str) -> bytes:
        piece = match if match.isascii() else match.encode().decode("latin-1")
        return array("i", self.encode_piece(piece)).tobytes()

    def _encode_unit(self, unit: str) -> bytes:
        matches = self.pieces.findall(unit)
        if len(matches) == 1:
            return self._encode_match(unit)
        return b"".join([self.known.get(match) or self._remembered(match, self._encode_match) for match in matches])

    def _remembered(self, piece: str, encode: Callable[[str], bytes]) -> bytes:
        """Ids of a piece that is not among the new ones, which it joins."""
        ids = self.known_before.get(piece)
        if ids is None:
            ids = encode(piece)
        if len(piece) <= REMEMBERED_CHARS:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as packed 32-bit integers.

        No match of the pattern goes on from a character that is not white space to a space, so a
        text without longer runs of white space is cut before each space, and each unit is
        remembered.
        """
        if _LONG_BLANK.search(text):
            return self._encode_unit(text)
        first, *others = text.split(" ")
        known, found = self.known, []
        for unit in [first, *[" " + other for other in others]]:
            ids = known.get(unit)
            if ids is None:
                if len(known) > REMEMBERED:
                    self.known_before, self.known = known, {}
                    known = self.known
                ids = self._remembered(unit, self._encode_unit)
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_LOADED: dict[BpeFile, ByteBpe] = {}


def byte_bpe(file: BpeFile) -> ByteBpe:
    """The encoder of a file, kept for later tasks of this process."""
    if file not in _LOADED:
        _LOADED.clear()
        _LOADED[file] = ByteBpe(file)
    return _LOADED[file]


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_text(text: Column, file: BpeFile) -> Column:
    """Token ids of every whole text, an ``array<int>``; a null text counts as empty. An empty table stays empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(file)
        return _id_lists([bpe.encode(text.as_py() or "") for text in texts])

    return encode(text)


def round_trip(text: Column, file: BpeFile) -> Column:
    """As :func:`encode_text`, with the bytes that the ids decode to: a struct of ``ids`` and ``decoded``.

    Spark runs a function again for each function that reads its result, so both come from one.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(file)
        packed = [bpe.encode(text.as_py() or "") for text in texts]
        decoded = pa.array([bpe.decode(np.frombuffer(ids, np.int32).tolist()) for ids in packed], pa.binary())
        return pa.StructArray.from_arrays([_id_lists(packed), decoded], names=["ids", "decoded"])

    return encode(text)


def decode_ids(token_ids: Column, file: BpeFile) -> Column:
    """Bytes of every array of token ids; null stays null, and an unknown id is an error."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = byte_bpe(file)
        return pa.array([None if one is None else bpe.decode(one) for one in ids.to_pylist()], pa.binary())

    return decode(token_ids)
