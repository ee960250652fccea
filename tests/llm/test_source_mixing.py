import pytest

from loanlens.llm import source_mixing
from tests.llm.rows import documents


def cells_of(spark, tokens):
    return spark.createDataFrame([(source, lang, topic, n) for (source, lang, topic), n in tokens.items()],
                                 "source string, lang string, topic string, tokens long")


def test_raked_weights_meet_all_marginals(spark):
    cells = cells_of(spark, {(s, l, t): 10 + 7 * len(s) * (l == "en") + (t == "prose") * 30
                             for s in ("a", "bb", "ccc") for l in ("en", None) for t in ("prose", "figures")})
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("bb", 0.3), ("ccc", 0.2)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.9), (None, 0.1)], "lang string, share double"),
        "topic": spark.createDataFrame([("prose", 0.4), ("figures", 0.6)], "topic string, share double"),
    }
    weighted = source_mixing.rake(cells, targets).toPandas()
    assert weighted.weight.sum() == pytest.approx(1, rel=1e-2)
    for dimension, shares in targets.items():
        found = weighted.groupby(dimension, dropna=False).weight.sum()
        for value, share in shares.collect():
            held = found[found.index.isna()].sum() if value is None else found[value]
            assert held == pytest.approx(share, rel=5e-3)


def test_sample_is_reproducible_and_near_its_targets(spark):
    texts = [("plain words here " * 5, "call +1 (555) 010", "see the license")[n % 10 % 3] for n in range(3_000)]
    docs = documents(spark, texts)
    shares = spark.createDataFrame([("src0", 0.6), ("src1", 0.2), ("src2", 0.1), (None, 0.1)], "source string, share double")
    sample = source_mixing.sample_mix(docs, {"source": shares})
    kept = sample.groupBy("source").sum("_tokens").toPandas().set_index("source")["sum(_tokens)"]
    assert kept["src0"] / kept.sum() == pytest.approx(0.6, abs=0.05)
    again = source_mixing.sample_mix(docs.repartition(5), {"source": shares})
    assert {row.doc_id for row in again.collect()} == {row.doc_id for row in sample.collect()}


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "x " * 100_000, "a", "a"]).selectExpr("*", "1 AS topic", "2 AS weight", "3 AS tokens")
    drawn = source_mixing.sampling_probabilities(docs)
    assert drawn.count() == 5 and drawn.where("_probability > 0 AND _probability <= 1.0000001").count() == 5
    assert source_mixing.sample_mix(docs.limit(0)).count() == 0


def test_a_rare_source_does_not_thin_the_others(spark):
    docs = spark.range(4_000).selectExpr("id AS doc_id", "'some plain words' AS text", "'en' AS lang",
                                         "CASE WHEN id = 0 THEN 'rare' ELSE 'usual' END AS source")
    shares = spark.createDataFrame([("rare", 0.01), ("usual", 0.99)], "source string, share double")
    counts = {row.source: row["count"] for row in source_mixing.sample_mix(docs, {"source": shares})
              .groupBy("source").count().collect()}
    assert 2_200 < counts["usual"] < 2_550 and counts["rare"] in (23, 24, 25)
    once = source_mixing.sample_mix(docs, {"source": shares}, repeat=False)
    assert once.where("source = 'rare'").count() == 1 and 2_200 < once.count() < 2_550


def test_tokens_do_not_depend_on_spaces(spark):
    texts = ["one two three four", "one\ntwo\nthree\nfour", "\u65e5\u672c\u8a9e" * 100, None]
    found = source_mixing.sampling_probabilities(documents(spark, texts)).select("doc_id", "_tokens").collect()
    tokens = dict(map(tuple, found))
    assert tokens[0] == tokens[1] > 4 and tokens[2] > 100 and tokens[3] == 1


def test_rows_without_identifier_are_drawn_apart(spark):
    docs = spark.range(400).selectExpr("CAST(NULL AS long) AS doc_id", "'word ' || (id + 1000) AS text", "'en' AS lang",
                                       "'web' AS source")
    assert 180 < source_mixing.sample_mix(docs).count() < 300


def test_contradictory_targets_warn(spark):
    cells = cells_of(spark, {("a", "en", "prose"): 10, ("b", "de", "prose"): 10})
    targets = {"source": spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, share double"),
               "lang": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double")}
    with pytest.warns(UserWarning, match="off their targets"):
        source_mixing.rake(cells, targets, most_sweeps=2)
