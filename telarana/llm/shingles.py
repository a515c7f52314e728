"""Hashes of words and of word shingles for whole Arrow text columns, in numpy.

A word is a run without ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return), with A-Z lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in groups of about so many bytes, which bounds the working arrays.
SLICE_BYTES = 1 << 21

_BLANKS = [0x20, *range(0x09, 0x0E)]
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte: A-Z as a-z, white space zero."""
    values = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_BLANKS] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = _VALUES != 0


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of whole texts of about ``slice_bytes`` bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice of texts, in order, and the number of words of each text."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    in_word = _IS_WORD[raw]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    first_bytes = bounds[:-1][bounds[:-1] < len(raw)]
    begins[first_bytes] = in_word[first_bytes]
    starts = np.flatnonzero(begins)
    per_text = np.searchsorted(starts, bounds[1:]) - np.searchsorted(starts, bounds[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), per_text
    lengths = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER))
    terms = _VALUES[raw[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(terms, starts - starts[0])), per_text


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in order, and the number of runs of each text.

    A text with fewer words has one run, all its words; a text without words has none.
    """
    words, per_text = word_hashes(texts)
    ends = np.cumsum(per_text)
    counts = np.where(per_text >= width, per_text - width + 1, np.minimum(per_text, 1))
    owner = np.repeat(np.arange(len(per_text)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, end = first + (ends - per_text)[owner], ends[owner]
    padded = np.append(words, np.zeros(width, np.uint64))
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        hashes = hashes * _MULTIPLIER + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(hashes), counts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, ascending."""
    for part in text_slices(texts):
        hashes, counts = shingle_hashes(part, width)
        for one in np.split(hashes, np.cumsum(counts)[:-1]):
            yield np.unique(one)
