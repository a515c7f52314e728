"""Spelling variants against plain Python, on made-up words."""

import random
from collections import Counter

import pytest

from telarana.llm import spelling
from telarana.llm.spelling import group_spellings


def one_edit(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def expected_rows(occurrences, letters, min_length=5, min_count=3):
    counts = {word: n for word, n in Counter(occurrences).items() if word and len(word) >= min_length and n >= min_count}
    near = {word: sorted({other for other in one_edit(word, letters) if other in counts} - {word}) for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


@pytest.mark.parametrize("longest", [spelling.LONGEST, 6])
def test_variants_match_plain_python(spark, monkeypatch, longest):
    monkeypatch.setattr(spelling, "LONGEST", longest)
    rng = random.Random(7)
    letters = "abÿ"
    words = ["".join(rng.choices(letters, k=rng.randrange(3, 10))) for _ in range(300)]
    words += ["a" * k for k in range(4, 12)] + [None, "", "x"]
    occurrences = [word for word in words for _ in range(rng.choice([1, 3, 5, 12, 40]))]
    rows = spark.createDataFrame([(word, 1) for word in occurrences], "word string, n int")
    found = group_spellings(rows).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == expected_rows(occurrences, letters)


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 10_000
    occurrences = [long] * 9 + [long + "a"] * 3 + [long[:500] + "c" + long[501:]] * 4 + ["short"] * 3
    rows = spark.createDataFrame([(word,) for word in occurrences], "word string")
    found = {(len(row.word), row.n, row.n_near, row.form_n, row.root == long) for row in group_spellings(rows).collect()}
    assert found == {(20_000, 9, 2, None, True), (20_001, 3, 1, 9, True), (20_000, 4, 1, 9, True), (5, 3, 0, None, False)}
    assert group_spellings(rows.limit(0)).collect() == []
