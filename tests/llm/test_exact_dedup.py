import hashlib
import re
from collections import defaultdict

from loanlens.llm import exact_dedup, jobs
from tests.llm.rows import COLUMNS, documents, stored_texts


def lowered(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[lowered(text)].append(doc_id)
    return {doc_id: (max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for doc_id in ids}


def test_all_copies_of_a_table_are_found(spark, sf0001):
    found = {row[0]: tuple(row[1:]) for row in jobs.exact_copies(spark, sf0001).collect()}
    assert found == brute_force(stored_texts(spark, sf0001))


def test_odd_texts_and_merge_rounds(spark):
    texts = ["Same", "same", "SAME", None, "", "É", "é", "long " * 50_000, "Long " * 50_000, "alone"] + ["hot"] * 40
    found = exact_dedup.find_copies(documents(spark, texts, parts=9), fan_in=2).collect()
    expected = brute_force(enumerate(texts))
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in found} == {
        doc_id: values[:3] for doc_id, values in expected.items()}


def test_smallest_identifier_can_stay(spark):
    kept = exact_dedup.find_copies(documents(spark, ["a", "b", "A", "b"]), keep="min").where("kept")
    assert {row.doc_id for row in kept.collect()} == {0, 1}


def test_null_identifier_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a", None, None, None), (3, "A", "en", "s", 1), (None, "b", None, None, None)],
                                 COLUMNS)
    found = {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in exact_dedup.find_copies(rows).collect()}
    assert found == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}
    assert exact_dedup.find_copies(rows.limit(0)).count() == 0


def test_clashing_columns_survive_the_removal_of_copies(spark):
    docs = documents(spark, ["a", "A", "b"]).selectExpr("*", "'x' AS digest", "1 AS kept", "2 AS copies")
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == {1, 2}


def test_rows_are_removed_by_identifier_and_text(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (None, "b"), (None, "b"), (2, "c"), (3, "C"), (2, "only here"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(row.doc_id, row.text.lower()) for row in exact_dedup.without_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, "a"), (None, "b"), (3, "c"), (2, "only here")], key=str)


def test_texts_are_hashed_once_to_remove_copies(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "B")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be broadcast
    try:
        left = exact_dedup.without_copies(docs)
        assert sorted(row.doc_id for row in left.collect()) == [1, 3]
        plan = left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.partition("Initial Plan")[0].count("ArrowEvalPython") == 1
