import corpus_pipeline
from tests.llm.rows import documents


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        after = docs.count()
        assert docs.columns == columns and 0 < after <= before, name
        before = after
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == after


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "123 456", "the same few words of text", "The same few words of text"])
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "").checkpoint()
    assert [row.doc_id for row in kept.collect()] == [4]
    assert kept.first().lang == "en"
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, "").checkpoint()
    assert empty.count() == 0
