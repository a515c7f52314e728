"""The corpus pipeline over a whole table."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.dtypes == columns, name
        assert 0.7 * before < docs.count() <= before, name
    assert docs.count() < before
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert last.filter("not decodes").count() == 0 and last.count() == docs.count()


def test_stages_keep_columns_with_clashing_names(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    names = ["score", "lang_pred", "n_removed", "class_id", "n_shingles", "items", "carried_0"]
    docs = docs.select("*", *(docs.doc_id.cast("string").alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns[-len(names) :] == names
        assert all(docs.filter(f"{column} != cast(doc_id as string)").isEmpty() for column in names), name
