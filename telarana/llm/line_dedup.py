"""Remove lines that many sites share, such as menus, notices and syndicated passages.

The spread of a line is the number of distinct sites it stands on. One HyperLogLog sketch of sites
per line hash estimates it: sketches merge, so a line on every page costs no more than a rare one.
Lines whose estimate is near the threshold are counted exactly. A passage of many words does not come
about twice by chance, so it is shared as soon as a second site has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telarana.llm.columns import hidden
from telarana.llm.links import stored
from telarana.session import ensure_checkpoint_dir

#: Estimates within this part of the threshold are replaced by exact counts. Sketches of 2^12
#: registers err by less than 2 % in all but a few cases in a hundred.
NEAR = 0.25

#: Lines of more words than this are shared from ``PASSAGE_SITES`` sites on.
PASSAGE_WORDS = 50
PASSAGE_SITES = 2


def remove_shared_lines(docs: DataFrame, min_sites: int = 5, site: str = "source") -> DataFrame:
    """``docs`` (doc_id, text, ``site``, ...) without lines found on ``min_sites`` sites or more.

    For lines of more than ``PASSAGE_WORDS`` words, ``PASSAGE_SITES`` sites are enough.
    One occurrence stays: the first one in the document with the smallest id (null ids come last;
    rows that share an id count as one document). Lines compare without outer white space, and blank
    lines always stay. Rows without a site add none. ``n_removed`` is the number of lines taken
    from the text; a null text stays null. A column of that name is replaced, others stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    carried, restored = hidden(docs, "text", "n_removed")
    rows = docs.select(*carried, "text", F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    is_passage = F.col("line").rlike(rf"^(?:\S++\s++){{{PASSAGE_WORDS}}}\S")
    # Lines are read three times below, and cutting and hashing the texts costs far more than reading this table.
    lines = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(site).cast("string").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .withColumn("line", F.regexp_replace("line", r"^\s+|\s+$", ""))
        .filter("line != ''")
        .select(F.col("doc_id").alias("id"), "text_key", "site", "at", F.unhex(F.md5("line")).alias("line_hash"), is_passage.alias("is_passage")),
        "lines",
    )
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "at")
    spread = lines.groupBy("line_hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"), F.min(place).alias("first"), F.first("is_passage").alias("is_passage"))
    least = F.when(F.col("is_passage"), min(PASSAGE_SITES, min_sites)).otherwise(min_sites)
    # Few lines pass, but their number is not bounded, so they are stored rather than broadcast.
    likely = spread.withColumn("least", least).filter(F.col("sites") >= F.col("least") * (1 - NEAR)).checkpoint()
    near = likely.filter(F.col("sites") <= F.col("least") * (1 + NEAR))
    # Each task keeps one row per line and site, so a line on very many pages is not one large group.
    exact = lines.select("line_hash", "site").distinct().join(near.select("line_hash"), "line_hash", "left_semi").groupBy("line_hash").agg(F.count_distinct("site").alias("sites"))
    shared = (
        likely.filter(F.col("sites") > F.col("least") * (1 + NEAR))
        .select("line_hash", "first")
        .unionByName(near.drop("sites").join(exact, "line_hash").filter(F.col("sites") >= F.col("least")).select("line_hash", "first"))
        .checkpoint()
    )
    removed = (
        lines.join(shared, "line_hash")
        .filter(place != F.col("first"))
        .groupBy("id", "text_key")
        .agg(F.collect_set("at").alias("removed"))
    )
    cleaned = rows.alias("r").join(removed.alias("x"), F.col("r.id").eqNullSafe(F.col("x.id")) & (F.col("r.text_key") == F.col("x.text_key")), "left")
    # The lines between removed ones are taken run by run, so long documents take time in proportion to their lines.
    lines = F.when(F.col("removed").isNotNull(), F.split("r.text", "\n"))
    cut = cleaned.select("r.*", "removed", lines.alias("lines")).withColumn("at", F.concat(F.array(F.lit(-1)), F.sort_array("removed"), F.array(F.size("lines"))))
    runs = F.transform(F.sequence(F.lit(1), F.size("removed") + 1), lambda k: F.slice("lines", F.get("at", k - 1) + 2, F.get("at", k) - F.get("at", k - 1) - 1))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return cut.select(*restored, text.alias("text"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
