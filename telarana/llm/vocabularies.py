"""Tokenizer files, loaded once per worker process, and encoding of Arrow text columns with them.

The file is read where the job is planned and travels to the tasks with the code, so executors need
no copy of it.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Spark runs one task per core; the library must not start threads of its own beside them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Words remembered per worker process before the memory is emptied.
REMEMBERED_WORDS = 1 << 20

#: Bytes of remembered words after which the memory is emptied, too.
REMEMBERED_BYTES = 1 << 26

#: Words remembered without their case and punctuation, as many words differ only in these.
REMEMBERED_FORMS = 1 << 16

#: Words given to the library at a time. Its results take many times the memory of the words.
ENCODED_WORDS = 1 << 13

#: Letters without combining marks or other rules that look at their neighbours.
_LETTERS = "".join(letter for letter in map(chr, range(0x100)) if letter.isalpha())
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]?)")


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class PlainWords:
    """Encodes words of Latin letters, with at most one punctuation mark after them, by the tokenizer's model alone.

    That leaves out the search for special strings, the rewriting and the cutting of every word, which
    take longer than the model. How letters reach the model is asked once for each letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pieces(text: str) -> list[str]:
            if tokenizer.normalizer:
                text = tokenizer.normalizer.normalize_str(text)
            return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

        tokenize = tokenizer.model.tokenize
        self._ids = lru_cache(REMEMBERED_FORMS)(lambda form: _packed([token.id for token in tokenize(form)]))
        self._forms = str.maketrans({letter: "".join(pieces(letter)) for letter in _LETTERS})
        self._marks = {mark: _packed(tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ["", *string.punctuation]}
        #: Whether the tokenizer changes letters one by one, keeps them together and cuts before punctuation.
        self.usable = (
            pieces(_LETTERS) == [_LETTERS.translate(self._forms)]
            and all(pieces("a" + mark) == pieces("a") + pieces(mark) for mark in string.punctuation)
            and not any(_PLAIN_WORD.fullmatch("a" + token.content) for token in tokenizer.get_added_tokens_decoder().values())
        )

    def encode(self, word: str) -> bytes | None:
        """Token ids of a word as 32-bit integers, or None if it has other characters."""
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            return None
        letters, mark = plain.groups()
        return self._ids(letters.translate(self._forms)) + self._marks[mark]


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece.

    ``by_word`` says that the tokenizer drops white space, so that it encodes each word by itself.
    Words are then encoded once and remembered, with the same result.
    """

    kind: str
    content: bytes = field(repr=False)
    by_word: bool = False

    @classmethod
    def read(cls, path: str, by_word: bool = False) -> TokenizerFile:
        kind = os.path.splitext(path)[1]
        if kind not in (".json", ".model"):
            raise ValueError(f"not a tokenizer file: {path}")
        with open(path, "rb") as file:
            return cls(kind, file.read(), by_word)

    @property
    def digest(self) -> str:
        """Names the token ids this file gives: its content and the version of its library."""
        library = "tokenizers" if self.kind == ".json" else "sentencepiece"
        return hashlib.sha256(self.content + f"{library} {version(library)}".encode()).hexdigest()


class Encoder:
    """Encodes text columns to token ids, without begin, end or other added tokens."""

    def __init__(self, file: TokenizerFile):
        self.by_word = file.by_word
        self._forget()
        self._plain: PlainWords | None = None
        if file.kind == ".json":
            from tokenizers import Tokenizer

            model = Tokenizer.from_str(file.content.decode())
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            if file.by_word and (plain := PlainWords(model)).usable:
                self._plain = plain
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=file.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        places = self._places(coded.dictionary).take(coded.indices)
        per_word = self.ids.take(places)
        return pa.ListArray.from_arrays(per_word.offsets.take(words.offsets), per_word.values)

    def _places(self, words: pa.Array) -> pa.Array:
        """Where the ids of each word are remembered. Words must differ."""
        if len(self.words) > REMEMBERED_WORDS or self.words.nbytes > REMEMBERED_BYTES:
            self._forget()
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        added = pa.array(np.arange(len(self.words), len(self.words) + len(new), dtype=np.int32))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, self._encode_words(new.to_pylist())])
        return pc.replace_with_mask(places, places.is_null(), added)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        found = [self._plain.encode(word) for word in words] if self._plain else [None] * len(words)
        others = [place for place, ids in enumerate(found) if ids is None]
        for first in range(0, len(others), ENCODED_WORDS):
            some = others[first : first + ENCODED_WORDS]
            for place, ids in zip(some, self._encode([words[place] for place in some]), strict=True):
                found[place] = _packed(ids)
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


_ENCODERS: dict[TokenizerFile, Encoder] = {}


def encoder(file: TokenizerFile) -> Encoder:
    """The encoder of a file, kept for later tasks of this process."""
    if file not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[file] = Encoder(file)
    return _ENCODERS[file]
