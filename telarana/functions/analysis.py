"""The Spanish text analyser shared by the index and the query side.

Steps, all Column expressions on the JVM:

1. normalise to Unicode NFC (ASCII texts are in it already);
2. lower-case;
3. take maximal runs of Unicode letters and digits as words;
4. drop the Snowball Spanish stop words (the list Spark ML ships);
5. fold the accented vowels á é í ó ú ü to a e i o u u;
6. stem lightly: a final a, e or o, optionally followed by s, is removed when
   at least three characters remain.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_RE = r"[\p{L}\p{N}]+"
STEM_RE = r"^(.{3,}?)[aeo]s?\z"
ACCENTED = "áéíóúü"
FOLDED = "aeiouu"


@lru_cache(maxsize=None)
def spanish_stop_words() -> tuple[str, ...]:
    """The Snowball Spanish stop-word list (needs an active SparkContext)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("spanish"))


def nfc(text: Column) -> Column:
    """Unicode NFC through ICU (bundled with Spark), except for ASCII texts, which have one form."""
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.rlike(r"[^\x00-\x7F]"), composed).otherwise(text)


def fold_and_stem(word: Column) -> Column:
    return F.regexp_replace(F.translate(word, ACCENTED, FOLDED), STEM_RE, "$1")


def analyse(text: Column) -> Column:
    """``array<string>`` of index terms, in text order (repeats kept)."""
    stop = list(spanish_stop_words())
    words = F.regexp_extract_all(F.lower(nfc(text)), F.lit(WORD_RE), 0)
    kept = F.filter(words, lambda w: ~w.isin(stop))
    return F.transform(kept, fold_and_stem)
