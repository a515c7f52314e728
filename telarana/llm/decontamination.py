"""Find documents that hold benchmark questions, also with other numbers, names or units.

A text's template has typed placeholders for numbers, units and names. Windows of template words are
hashed and joined with those of the benchmark. Windows that lie alike in both texts, but for words added
or left out between them, are one occurrence of the question. It counts if its slots are filled
consistently: where the question repeats a value, the document repeats one too, and nowhere else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.llm.columns import hidden
from telarana.llm.links import stored
from telarana.llm.shingles import shingle_hashes, text_slices

#: Words per window.
WIDTH = 8

#: Shorter questions than a window, but of so many words or more, are also found among other words, with their own
#: values only. Still shorter ones are everyday phrases, and are found where a document has no other words.
SHORTEST = 4

#: The part of a question's windows that a document must hold.
SHARE = 0.5

#: Placeholders are characters that texts do not hold otherwise.
NUMBER, UNIT, NAME = "\x11", "\x12", "\x13"
_SLOTS = (NUMBER, UNIT, NAME)
_BLANKS = re.compile(r"[\x20\x09-\x0D]+")

_UNITS = (
    "mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|km/h|mph|"
    "miles?|feet|foot|ft|inch(?:es)?|lbs?|pounds?|ounces?|oz|euros?|dollars?|cents?|°C|°F|kWh|W|V|A|Hz|%|€|\\$|£"
)

#: Words that often open a sentence and are no names. They keep their place in the template.
_OPENERS = (
    "A|An|The|This|That|These|Those|I|You|He|She|It|We|They|My|Your|His|Her|Its|Our|Their|There|Here|"
    "How|What|When|Where|Which|Who|Whose|Why|If|As|At|By|For|From|In|Of|On|To|With|After|Before|During|"
    "And|But|Or|So|Then|Than|While|Since|Because|Each|Every|All|Some|Both|One|No|Not|Is|Are|Was|Were|Do|Does|Did|Can"
)

#: Bits of the filter that spares the join nearly all windows the benchmark does not have. Its size is fixed.
FILTER_BITS = 1 << 22

#: A window has two bits in the filter, taken from these places of its hash. With one, most that pass are not wanted.
_FILTER_SHIFTS = (0, 32)


def template(text: Column) -> Column:
    """The text with placeholders. White space stays, so template and text have the same words."""
    # Each pattern begins with what most characters fail at once.
    numbers = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?=[$€£\p{N}])[$€£]?+\p{N}++(?:[.,:/]\p{N}++)*+", NUMBER)
    units = F.regexp_replace(numbers, rf"{NUMBER}(\s?)(?:{_UNITS})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}")
    # A capital letter starts a name.
    return F.regexp_replace(units, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}'-])(?!(?:{_OPENERS})(?![\p{{L}}'-]))\p{{Lu}}[\p{{Ll}}'-]*+(?!\p{{L}})", NAME)


def _slots(words: list[str], originals: list[str]) -> list[str | None]:
    """The value in the slot of each word, None without one. A name of several words has the value of its last one."""
    values, after = [], ""
    for word, original in zip(reversed(words), reversed(originals), strict=True):
        if not any(slot in word for slot in _SLOTS):
            values.append(None)
        elif word.endswith(NAME) and after.startswith(NAME):
            values.append(values[-1])
        else:
            values.append(original.strip(".,;:!?"))
        after = word
    return values[::-1]


def _passing(hashes: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """The places of the hashes whose bits are all set in the filter ``known``. None lets all pass."""
    kept = np.arange(len(hashes))
    for shift in _FILTER_SHIFTS if known is not None else ():
        bits = (hashes[kept] >> np.uint64(shift) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        kept = kept[(known[bits >> 3] >> (bits & 7) & 1).astype(bool)]
    return kept


def windows(texts: DataFrame, key: str, filters: dict[int, np.ndarray | None]) -> DataFrame:
    """Rows (key, width, window, at, slots) for the windows of ``text``.

    ``filters`` has the widths, in words, each with the bits of the hashes wanted, or None for all.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in text_slices(batch["template"]):
                for width, known in filters.items():
                    hashes, counts = shingle_hashes(part, width)
                    kept = _passing(hashes, known)
                    ends = np.cumsum(counts)
                    owner = np.searchsorted(ends, kept, side="right")
                    slots, last, values = [], None, []
                    for at, text in zip(kept, owner, strict=True):
                        if text != last:
                            last, values = text, _slots(_words(part[text].as_py()), _words(batch["text"][first + text].as_py() or ""))
                        start = at - ends[text] + counts[text]
                        slots.append([value for value in values[start : start + width] if value is not None])
                    places = pa.array(kept - ends[owner] + counts[owner])
                    widths = pa.array(np.full(len(kept), width, np.int32))
                    columns = [batch[key].take(pa.array(first + owner)), widths, pa.array(hashes[kept].view(np.int64)), places, pa.array(slots, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, names=[key, "width", "window", "at", "slots"])
                first += len(part)

    rows = texts.select(key, "text", template(F.col("text")).alias("template"))
    return rows.mapInArrow(found, f"{key} long, width int, window long, at long, slots array<string>")


def _questions(benchmark: DataFrame) -> DataFrame:
    """The windows of all questions. Those of fewer words than a window have one more, of their own width."""
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    length = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    asked = windows(items, "item_id", {WIDTH: None})
    for width in range(SHORTEST, WIDTH):
        asked = asked.unionByName(windows(items.filter(length == width), "item_id", {width: None}))
    return asked.distinct()


def _filters(asked: DataFrame) -> dict[int, np.ndarray | None]:
    """For each width of the questions' windows the bits of their hashes."""
    filters = {WIDTH: np.zeros(FILTER_BITS // 8, np.uint8)}
    # At most one row per width and bit of the filter.
    bits = F.array(*(F.shiftright("window", shift).bitwiseAND(F.lit(FILTER_BITS - 1)) for shift in _FILTER_SHIFTS))
    for row in asked.select("width", F.explode(bits).alias("bit")).distinct().toLocalIterator():
        filters.setdefault(row.width, np.zeros(FILTER_BITS // 8, np.uint8))[row.bit >> 3] |= 1 << (row.bit & 7)
    return filters


def _words(text: str) -> list[str]:
    return [word for word in _BLANKS.split(text) if word]


def _one_to_one(pairs: Column) -> Column:
    """Whether each value of the question stands for one value of the document, and the other way round."""
    return (F.size(F.array_distinct(pairs["asked"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["slots"])) == F.size(pairs))


def _occurrences(aligned: DataFrame, share: float) -> DataFrame:
    """Rows (text_key, item_id) for questions of which an occurrence holds ``share`` of the windows.

    ``aligned`` has the windows ``held`` at each shift between question and text. Words added or left
    out change the shift on the way. So each shift takes in those that differ by no more than the
    question's ``size``, largest first, if their slots agree with what it has.
    """
    question = Window.partitionBy("text_key", "item_id")
    near = question.orderBy(F.col("shift") / F.col("size")).rangeBetween(-1, 1)
    enough = share * F.col("size")
    likely = aligned.withColumn("around", F.sum(F.size("held")).over(near)).withColumn("most", F.max("around").over(question)).filter(F.col("most") >= enough)
    part = F.struct((-F.size("held")).alias("order"), "held", "pairs")
    joined = likely.withColumn("parts", F.sort_array(F.collect_list(part).over(near)))

    def take_in(done: Column, new: Column) -> Column:
        pairs = F.array_union(done["pairs"], new["pairs"])
        return F.when(_one_to_one(pairs), F.struct(F.array_union(done["held"], new["held"]).alias("held"), pairs.alias("pairs"))).otherwise(done)

    whole = F.aggregate("parts", F.struct("held", "pairs"), take_in)
    return joined.filter(F.size(whole["held"]) >= enough).select("text_key", "item_id")


def find_questions(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` (text, ...) with ``items``, the ids of the ``benchmark`` items (item_id, text) found in the text.

    An item is found if the text holds ``share`` or more of its windows. One of fewer than ``WIDTH`` words
    is found as a whole, among other words only with its own values. Texts and items without words match
    nothing. Items without an id are left out, and items that share an id count as one
    question with all their windows. A column ``items`` is replaced.
    """
    asked = stored(_questions(benchmark), "questions")
    filters = _filters(asked)
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    question = asked.select("item_id", "width", "window", F.col("at").alias("asked_at"), F.col("slots").alias("asked"))
    met = windows(texts, "text_key", filters).distinct().join(question, ["width", "window"])
    if len(filters) > 1:
        # Short questions are looked up in the same windows, which are then read twice.
        met = stored(met, "met")
    aligned = met.filter(F.col("width") == WIDTH).groupBy("text_key", "item_id", (F.col("at") - F.col("asked_at")).alias("shift")).agg(
        F.collect_set("window").alias("held"), F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("asked", "slots")))).alias("pairs")
    )
    sizes = asked.filter(F.col("width") == WIDTH).groupBy("item_id").agg(F.count_distinct("window").alias("size"))
    leaks = _occurrences(aligned.filter(_one_to_one(F.col("pairs"))).join(sizes, "item_id"), share)
    if len(filters) > 1:
        # Items that share an id with longer ones are judged with these.
        single = met.filter((F.col("width") < WIDTH) & (F.col("asked") == F.col("slots"))).join(sizes.filter("size = 1"), "item_id")
        leaks = leaks.unionByName(single.select("text_key", "item_id"))
    per_text = stored(leaks.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items")), "leaks")
    carried, restored = hidden(docs, "items")
    rows = docs.select(*carried, F.xxhash64("text").alias("text_key")).join(per_text, "text_key", "left")
    return rows.select(*restored, F.coalesce("items", F.array().cast("array<long>")).alias("items"))
