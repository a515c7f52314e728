"""Find personal data in texts: strict patterns, and boosted trees over wider candidates.

Every kind has a strict pattern with a check, whose matches are always reported, and a wider one that
proposes candidates. Boosted trees score candidates by their format and their surroundings. They
learn from the candidates that a strict match confirms, also rewritten in wider forms. Candidates in
such a form are no examples of errors. A threshold per kind, set on the scores of all examples,
selects those that are reported as well.

All work is done with DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.llm.columns import hidden
from telarana.llm.links import stored

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. They start only where a longer match cannot have started before, and never give
#: characters back, so that long runs take time in proportion to their length.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Wider patterns: spelt-out addresses, other separators, numbers without a country code.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}+(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9+(])(?:\+|\()?[0-9][ ().0-9/-]{7,20}[0-9](?![0-9])",
}

#: Confirmed matches are also learnt in these wider forms: (kind, pattern, replacement).
REWRITTEN = (
    ("email", " ?@ ?", " [at] "),
    ("email", " ?@ ?", "(at)"),
    ("phone", r"^\+", ""),
    ("phone", r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", ""),
)

#: Separated digits that are no phone number: addresses, dates and amounts.
_NO_PHONE = (
    r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$|^[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}(?![0-9])"
    r"|^[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}(?![0-9])|^[0-9]{1,3}(?:[ .][0-9]{3})+$"
)

_MARK = "\x01"
_NEAR_CHARS = 24
_CUES = r"(?i)(mail|e-mail|contact|phone|tel|call|mobile|fax|card|visa|account|ip|address|host)[^A-Za-z0-9]{0,3}$"

#: Examples that the trees are fitted to, and the precision wanted of each kind.
SAMPLE = 20_000
PRECISION = 0.98

#: Scores are counted in so many steps.
STEPS = 1000


@dataclass
class CandidateModel:
    """Trees (none without a confirmed candidate) and the least score per kind, in steps."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, int]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    value = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, i: done + value(i) - F.when(value(i) > 9, 9).otherwise(0))
    return total % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    """The check of a strict match."""
    digits = _digits(match)
    small = F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .otherwise(F.length(digits).between(10, 15))
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """All matches of both sorts of patterns in ``text``, once per distinct text.

    Columns: text_key, kind, strict, match, start, end (code points, end exclusive), before, after.
    """
    # Marks are put around matches; the lengths of the parts between marks give their places.
    text = F.when(F.contains("text", F.lit(_MARK)), F.translate("text", _MARK, "\x02")).otherwise(F.col("text"))
    searches = [
        F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK).alias("parts"))
        for strict, patterns in ((True, STRICT), (False, WIDE))
        for kind, pattern in patterns.items()
    ]
    candidates = docs.filter(F.col("text").rlike("[0-9@]|[\\[(]at[\\])]"))
    found = candidates.select(F.xxhash64("text").alias("text_key"), F.explode(F.array(*searches)).alias("s")).filter(F.size("s.parts") > 1)
    parts = found.select("text_key", "s.kind", "s.strict", F.posexplode("s.parts").alias("at", "part"))
    is_match = F.col("at") % 2 == 1
    cut = parts.select(
        "text_key", "kind", "strict", "at",
        F.length("part").alias("size"),
        F.when(is_match, F.col("part")).alias("match"),
        F.when(~is_match, F.left("part", F.lit(_NEAR_CHARS))).alias("head"),
        F.when(~is_match, F.right("part", F.lit(_NEAR_CHARS))).alias("tail"),
    )
    # Copies of a text give the same parts.
    cut = cut.groupBy("text_key", "kind", "strict", "at").agg(*(F.first(name).alias(name) for name in ("size", "match", "head", "tail")))
    order = Window.partitionBy("text_key", "kind", "strict").orderBy("at")
    placed = cut.select(
        "text_key", "kind", "strict", "match", "size",
        F.sum("size").over(order).alias("end"),
        F.lag("tail").over(order).alias("before"),
        F.lead("head").over(order).alias("after"),
    )
    valid = ~F.col("strict") | _is_valid(F.col("kind"), F.col("match"))
    return placed.filter(F.col("match").isNotNull() & valid).withColumn("start", F.col("end") - F.col("size")).drop("size")


def _features(wide: DataFrame) -> DataFrame:
    """Format and context of each candidate. The checks of strict matches are not among them."""
    digits = F.length(_digits(F.col("match")))
    values = [
        *((F.col("kind") == kind).cast("double") for kind in KINDS),
        F.length("match"),
        digits,
        digits / F.length("match"),
        F.length(F.regexp_replace("match", "[A-Za-z0-9]", "")),
        F.size(F.split("match", "[^A-Za-z0-9]+")),
        F.array_max(F.transform(F.split("match", "[^0-9]+"), F.length)),
        F.col("match").rlike(r" |\[|\(").cast("double"),
        F.coalesce(F.col("before").rlike(r"(^|\s)$"), F.lit(True)).cast("double"),
        F.coalesce(F.col("after").rlike(r"^($|\s|[.,;:!?])"), F.lit(True)).cast("double"),
        F.coalesce(F.col("before").rlike(_CUES), F.lit(False)).cast("double"),
    ]
    named = wide.select("*", *(value.cast("double").alias(f"f{i}") for i, value in enumerate(values)))
    names = [f"f{i}" for i in range(len(values))]
    return VectorAssembler(inputCols=names, outputCol="features").transform(named).drop(*names)


def _may_be_right(kind: Column, match: Column) -> Column:
    """Whether a candidate without a strict match has one of the forms in ``REWRITTEN``."""
    phone = F.length(_digits(match)).between(10, 15) & match.rlike("[^0-9]") & ~match.rlike(_NO_PHONE)
    return F.when(kind == "email", match.rlike(r"[\[(]at[\])]")).otherwise((kind == "phone") & phone)


def _labelled(matches: DataFrame) -> DataFrame:
    """Wide candidates with ``label``: 1 if a strict match of the same kind overlaps them, null if they may be right without."""
    strict = matches.filter("strict").select("text_key", "kind", F.col("start").alias("from"), F.col("end").alias("to"))
    wide = matches.filter("not strict")
    overlaps = (F.col("from") < F.col("end")) & (F.col("to") > F.col("start"))
    confirmed = wide.join(strict, ["text_key", "kind"]).filter(overlaps).select("text_key", "kind", "start").distinct()
    label = F.coalesce("label", F.when(~_may_be_right(F.col("kind"), F.col("match")), 0.0))
    return wide.join(confirmed.withColumn("label", F.lit(1.0)), ["text_key", "kind", "start"], "left").withColumn("label", label)


def _examples(labelled: DataFrame) -> DataFrame:
    """Candidates that are known to be right or wrong, and the right ones in their wider forms."""
    forms = F.array(*(F.when(F.col("kind") == kind, F.regexp_replace("match", pattern, new)) for kind, pattern, new in REWRITTEN))
    rewritten = labelled.filter("label = 1").withColumn("form", F.explode(F.array_distinct(F.array_compact(forms))))
    rewritten = rewritten.filter(_may_be_right(F.col("kind"), F.col("form"))).withColumn("match", F.col("form")).drop("form")
    return labelled.filter("label is not null").unionByName(rewritten)


def fit_candidates(matches: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> CandidateModel:
    """Fit trees to at most ``sample`` of the examples in ``matches``, and thresholds to all of them."""
    examples = stored(_examples(_labelled(matches)), "examples")
    draw = F.xxhash64("text_key", "kind", "start", "match")
    drawn = stored(examples.orderBy(draw, "text_key", "kind", "start", "match").limit(sample), "sample")
    if drawn.filter("label = 1").isEmpty():
        return CandidateModel(None, {})
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(_features(drawn))
    counts = _scored(examples, trees).groupBy("kind", "score").agg(F.count("*").alias("found"), F.sum("label").alias("right"))
    best_first = Window.partitionBy("kind").orderBy(F.desc("score"))
    reached = counts.withColumn("precision", F.sum("right").over(best_first) / F.sum("found").over(best_first))
    kept = reached.filter(F.col("precision") >= precision).groupBy("kind").agg(F.min("score").alias("least"))
    return CandidateModel(trees, {row.kind: row.least for row in kept.collect()})


def _scored(wide: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(_features(wide)).withColumn("score", F.floor(vector_to_array("probability")[1] * STEPS))


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` (text, ...) with ``spans``, an array of (start, place of the kind in ``KINDS``, end, strict).

    Spans are in order of their starts and kinds. Candidates that overlap a strict match of their
    kind add nothing. A text without personal data, and a null text, has an empty array. A column
    ``spans`` is replaced.
    """
    matches = stored(find_matches(docs), "matches")
    model = fit_candidates(matches, sample)
    chosen = matches.filter("strict")
    if model.thresholds:
        least = F.create_map(*(F.lit(x) for pair in model.thresholds.items() for x in pair))
        new = _scored(_labelled(matches).filter("label is null or label = 0"), model.trees).filter(F.col("score") >= least[F.col("kind")])
        chosen = chosen.unionByName(new.select(*chosen.columns))
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(F.col("start").cast("long").alias("start"), kind.alias("kind"), F.col("end").cast("long").alias("end"), "strict")
    per_text = stored(chosen.groupBy("text_key").agg(F.sort_array(F.collect_list(span)).alias("spans")), "spans")
    carried, restored = hidden(docs, "spans")
    none = F.array().cast(per_text.schema["spans"].dataType)
    rows = docs.select(*carried, F.xxhash64("text").alias("text_key"))
    return rows.join(per_text, "text_key", "left").select(*restored, F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
