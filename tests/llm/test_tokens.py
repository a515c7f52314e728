"""Token stores, token counts and byte-level encoding against the tokenizer libraries.

All texts are made up for the tests.
"""

import base64
import os
import random
import string

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from telarana.llm import vocabularies
from telarana.llm.byte_bpe import BpeFile, ByteBpe, decode_ids, encode_text
from telarana.llm.jobs import SPLIT_PATTERN, byte_vocabulary
from telarana.llm.token_counts import count_tokens
from telarana.llm.token_store import read_tokens, write_tokens
from telarana.llm.vocabularies import TokenizerFile

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "Él said:\tit's 12 o'clock\n\nnow...",
    "",
    None,
    "   ",
    "a <|endoftext|> b <|ENDOFTEXT|>x",
    "é ́ x\xa0y\x1cz w",
    "no-blanks-" * 500,
    "word " * 3000,
    "漢字 😀😀 ß",
]


def library_ids(text):
    return Tokenizer.from_file(WORD_BPE).encode(text or "", add_special_tokens=False).ids


def test_store_round_trip(spark, tmp_path):
    rows = [(3 * i, text, "other") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, part string")
    write_tokens(docs, str(tmp_path / "t"), TokenizerFile.read(WORD_BPE, by_word=True), end_id=1)
    found = read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text, _) in zip(found, rows, strict=True):
        ids = library_ids(text) + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (doc_id, start, len(ids), ids)
        start += len(ids)
    some = read_tokens(spark, str(tmp_path / "t"), doc_ids=[3, 24, 999])
    assert sorted((row.doc_id, row.start) for row in some.collect()) == [(found[i].doc_id, found[i].start) for i in (1, 8)]


def test_store_of_no_rows_and_repeated_ids(spark, tmp_path):
    tokenizer = TokenizerFile.read(WORD_BPE, by_word=True)
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer, end_id=1)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
    docs = spark.createDataFrame([(1, "b"), (None, "c d"), (1, "a"), (1, "a")], "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "odd"), tokenizer, end_id=1)
    found = sorted((row.start, row.doc_id, row.n_tokens) for row in read_tokens(spark, str(tmp_path / "odd")).collect())
    assert found == [(0, None, 3), (3, 1, 2), (5, 1, 2), (7, 1, 2)]


@pytest.mark.parametrize(("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_come_from_the_cache(spark, tmp_path, name, by_word):
    tokenizer = TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], name), by_word)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], name))
        expected = [len(model.encode(text or "")) for text in TEXTS]
    else:
        model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        expected = [len(model.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    docs = spark.createDataFrame([(i, text, -1) for i, text in enumerate(TEXTS)] * 2, "doc_id long, text string, n_tokens int")
    cache = str(tmp_path / "cache")
    for part in (docs.filter("doc_id < 4"), docs, docs):
        found = count_tokens(part, tokenizer, cache).select("doc_id", "n_tokens").collect()
        assert all(row.n_tokens == expected[row.doc_id] for row in found) and len(found) == part.count()
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content_digest").distinct().count() <= len(TEXTS)


def test_byte_level_encoding_merges_by_rank(spark):
    file = byte_vocabulary()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "漢", "😀", "'s", "12", "\t", ".", "\x1c", "\xa0", "ab" * 40, "q"]
    texts = [text or "" for text in TEXTS] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(rng.choices("etaoin", k=4000)), "ab" * 4000, " " * 4000]
    docs = spark.createDataFrame([(text,) for text in [*texts, None]], "text string").repartition(4)
    encoded = docs.select("text", encode_text(docs.text, file).alias("ids"))
    for row in encoded.select("text", "ids", decode_ids(encoded.ids, file).alias("decoded")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_learnt_vocabularies_match_merging():
    """Vocabularies of few letters, in which pieces have many covers. Merges are learnt from random text."""
    rng = random.Random(4)
    for _ in range(30):
        tokens = [bytes([b]) for b in range(256)]
        corpus = [bytes([b]) for b in rng.choices(b"abc", k=2000)]
        while len(tokens) < 290:
            at = rng.randrange(len(corpus) - 1)
            pair = corpus[at : at + 2]
            if b"".join(pair) in tokens:
                continue
            tokens.append(b"".join(pair))
            merged = []
            while corpus:
                size = 2 if corpus[:2] == pair else 1
                merged.append(b"".join(corpus[:size]))
                del corpus[:size]
            corpus = merged
        content = b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens))
        own = ByteBpe(BpeFile(content, r"\S+|\s+"))
        library = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        for _ in range(100):
            piece = "".join(rng.choices("abc", k=rng.randrange(1, 40)))
            assert own.encode_piece(piece) == library.encode_ordinary(piece)


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(vocabularies, "ENCODED_WORDS", 10)
    encoder, sizes = vocabularies.Encoder(TokenizerFile.read(WORD_BPE, by_word=True)), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: sizes.append(len(words)) or encode(words))
    text = " ".join(f"palabra{i}" for i in range(95))
    assert encoder.encode(pa.array([text, None, text])).to_pylist() == [library_ids(text), [], library_ids(text)]
    assert max(sizes) == 10


def test_plain_words_go_to_the_model_alone(monkeypatch):
    encoder, others = vocabularies.Encoder(TokenizerFile.read(WORD_BPE, by_word=True)), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: others.extend(words) or encode(words))
    rng = random.Random(5)
    letters = "".join(c for c in map(chr, range(256)) if c.isalpha())
    plain = ["".join(rng.choices(letters, k=rng.randrange(1, 12))) + rng.choice(["", *string.punctuation]) for _ in range(3000)]
    rest = ["H\u0331a", "it's", "a\tb", "x<|endoftext|>", "end...", "ΟΔΟΣ", "A1", "<|ENDOFTEXT|>", "'s", "a\xa0b", "\u0301e"]
    texts = [" ".join(plain), *rest, None, "", " \n "]
    assert encoder.encode(pa.array(texts)).to_pylist() == [library_ids(text) for text in texts]
    assert set(others) == {"", *rest}


def test_words_are_right_after_the_memory_was_emptied(monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_WORDS", 3)
    encoder = vocabularies.Encoder(TokenizerFile.read(WORD_BPE, by_word=True))
    for text in ["uno dos tres", "dos cuatro 5", "uno cinco dos", "", "tres 5"]:
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize("change", ["special string", "letters that change together", "punctuation kept"])
def test_other_tokenizers_see_whole_words(change):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "aeb": 1, "zAB": 2, "a.": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation()])
    assert vocabularies.PlainWords(tokenizer).usable
    if change == "special string":
        tokenizer.add_special_tokens(["eb"])
    elif change == "letters that change together":
        tokenizer.normalizer = normalizers.Replace("AB", "zAB")
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    file = TokenizerFile(".json", tokenizer.to_str().encode(), by_word=True)
    texts = ["aeb AB a.", "a. aeb"]
    assert vocabularies.Encoder(file).encode(pa.array(texts)).to_pylist() == [tokenizer.encode(text).ids for text in texts]
