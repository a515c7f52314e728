"""Benchmark questions in made-up documents."""

from pyspark.sql import functions as F

from telarana.llm import decontamination
from telarana.llm.decontamination import find_questions

QUESTION = "On his way home Tom buys 12 apples and 7 pears, then Tom gives 12 km of string to Anna and walks on"
OTHER = "How many of the boxes in the old store are still full when the last train has left the town"


def test_questions_are_found_with_other_values(spark):
    changed = QUESTION.replace("Tom", "Mia").replace("12", "350").replace("7", "9").replace("km", "miles").replace("Anna", "Bob")
    mixed = QUESTION.replace("Tom buys", "Mia buys").replace("gives 12", "gives 7")
    rows = {
        1: (QUESTION, [1]),
        2: (f"Some words before. {changed}\nand after {OTHER.upper()}", [1, 2]),
        3: (mixed, []),
        4: ("Nothing of the sort. " * 40, []),
        5: (None, []),
        6: ("", []),
        7: (OTHER[:40], []),
        8: ("x " * 40000 + OTHER, [2]),
    }
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in rows.items()] * 2, "doc_id long, text string, window string")
    benchmark = spark.createDataFrame([(1, QUESTION), (2, OTHER), (2, OTHER), (3, None), (4, ""), (None, "Nothing of the sort. " * 3)], "item_id int, text string")
    found = find_questions(docs, benchmark, share=0.7).collect()
    assert len(found) == 16 and {row.window for row in found} == {"x"}
    assert {row.doc_id: row["items"] for row in found} == {i: items for i, (_, items) in rows.items()}


def test_names_at_the_start_of_sentences(spark):
    question = "Tom has 5 apples. Tom gives 2 apples to Anna. Tom buys 7 more. How many apples does Tom have?"
    changed = question.replace("Tom", "Mia").replace("Anna", "Bob").replace("5", "8").replace("2", "3").replace("7", "11")
    mixed = changed.replace("Mia buys", "Bob buys")
    docs = spark.createDataFrame([(1, changed), (2, f"Some words before.\n{changed} And after."), (3, mixed)], "doc_id long, text string")
    found = find_questions(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {row.doc_id: row["items"] for row in found} == {1: [1], 2: [1], 3: []}


def test_questions_with_words_added_or_left_out(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    named = " ".join([*words[:20], "Tom", *words[20:]]).replace("word", "other")
    text = " ".join(words)
    rows = {
        1: (" ".join([*words[:20], "new", *words[20:]]), [1]),
        2: (" ".join([*words[:20], *words[21:]]), [1]),
        3: (named.replace("Tom", "Mary Ann"), [2]),
        4: (" ".join([*words[:20], *["far"] * 200, *words[20:]]), []),
        5: (" ".join(words[:20]) + " and " + " ".join(words[:20]), []),
    }
    docs = spark.createDataFrame([(i, row[0]) for i, row in rows.items()], "doc_id long, text string")
    found = find_questions(docs, spark.createDataFrame([(1, text), (2, named)], "item_id long, text string")).collect()
    assert {row.doc_id: row["items"] for row in found} == {i: items for i, (_, items) in rows.items()}


def test_short_questions(spark):
    short, shorter = "How many legs have 3 spiders?", "Who was it?"
    rows = {
        1: (short, [1]),
        2: (f"Some words before. {short.lower()} And {'some after. ' * 5}", [1]),
        3: (short.replace("3", "4"), [1]),
        4: (f"Some words before. {short.replace('3', '4')} And some after.", []),
        5: (f"Some words before. {shorter} And some after.", []),
        6: (shorter, [2]),
        7: ("How many legs have 3", []),
        8: (f"{QUESTION} {short}", [1, 3]),
    }
    docs = spark.createDataFrame([(i, row[0]) for i, row in rows.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, short), (2, shorter), (3, QUESTION), (3, "Nothing of the sort")], "item_id long, text string")
    found = find_questions(docs, benchmark).collect()
    assert {row.doc_id: row["items"] for row in found} == {i: items for i, (_, items) in rows.items()}


def test_few_windows_pass_that_no_question_has(spark):
    texts = [" ".join(f"{word}{i}x".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(20000)) for word in ("asked", "other")]
    benchmark = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    filters = decontamination._filters(decontamination._questions(benchmark))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    passed = {row.doc_id: row["count"] for row in decontamination.windows(docs, "doc_id", filters).groupBy("doc_id").count().collect()}
    assert passed[0] == 20000 - decontamination.WIDTH + 1
    assert passed.get(1, 0) < 20


def test_units_after_numbers(spark):
    number, unit = decontamination.NUMBER, decontamination.UNIT
    rows = {"5 km and 7km": f"{number} {unit} and {number}{unit}", "5  km, 5 kmx, $3.50 %": f"{number}  km, {number} kmx, {number} {unit}", "$ 5\nh": f"$ {number}\n{unit}", "km 5": f"km {number}"}
    made = spark.createDataFrame([(text,) for text in rows], "text string").select("text", decontamination.template(F.col("text")).alias("made"))
    assert {row.text: row.made for row in made.collect()} == rows


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert find_questions(docs.limit(0), benchmark).count() == 0
    assert find_questions(docs, benchmark.limit(0)).first()["items"] == []
