import math

import numpy as np

from loanlens.llm import jobs, topk_search


def brute_force(vectors, is_query, k):
    usable = {vec_id: [math.floor(64 * float(x)) for x in vector] for vec_id, vector in vectors
              if vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    ids = np.array(sorted(usable))
    matrix = np.array([usable[vec_id] for vec_id in ids], np.int64)
    rows = []
    for query_id in filter(is_query, usable):
        scores = matrix @ np.array(usable[query_id], np.int64)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        rows += [(query_id, rank, int(ids[n]), int(scores[n])) for rank, n in enumerate(order, 1)]
    return sorted(rows)


def test_every_twentieth_vector_of_a_table(spark, sf001):
    vectors = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    found = sorted(tuple(row) for row in jobs.top_matches(spark, sf001).collect())
    assert found == brute_force(vectors, lambda vec_id: vec_id % 20 == 0, 20)


def test_odd_vectors_ties_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "INDEX_BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(5)
    vectors = [(n, [float(x) for x in rng.integers(-3, 4, 4) / 8]) for n in range(200)]
    vectors += [(200, None), (201, [0.1, None, 0.2, 0.3]), (202, [float("nan")] * 4), (203, [float("inf"), 0.0, 0.0, 0.0])]
    frame = topk_search.quantise(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    found = topk_search.search_top_k(frame, frame.where("vec_id % 3 = 0"), 9)
    assert sorted(tuple(row) for row in found.collect()) == brute_force(vectors, lambda n: n % 3 == 0, 9)


def test_few_or_no_vectors(spark):
    frame = topk_search.quantise(spark.createDataFrame([(1, [0.5]), (2, [0.25])], "vec_id long, embedding array<float>"))
    assert [tuple(row) for row in topk_search.search_top_k(frame, frame.where("vec_id = 1")).collect()] == [(1, 1, 2, 512)]
    assert topk_search.search_top_k(frame, frame.limit(0)).count() == 0
    assert topk_search.search_top_k(frame.limit(0), frame).count() == 0


def test_repeated_rows(spark):
    vectors = [(n % 6, [float(n % 6), 1.0]) for n in range(18)]
    frame = topk_search.quantise(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    found = sorted(tuple(row) for row in topk_search.search_top_k(frame, frame.where("vec_id IN (0, 5)"), 4).collect())
    top = 64 * 64 * 5 * 4 + 64 * 64
    assert found == [(0, rank, vec_id, 4096) for rank, vec_id in enumerate([1, 1, 1, 2], 1)] + [
        (5, rank, vec_id, score) for rank, (vec_id, score) in enumerate([(4, top)] * 3 + [(3, top - 5 * 4096)], 1)]


def test_different_queries_under_one_id(spark):
    frame = topk_search.quantise(spark.createDataFrame([(1, [1.0]), (1, [-1.0]), (2, [1.0]), (3, [2.0])],
                                                       "vec_id long, embedding array<float>"))
    found = topk_search.search_top_k(frame, frame.where("vec_id = 1"), 1).collect()
    assert sorted(tuple(row) for row in found) == [(1, 1, 2, -4096), (1, 1, 3, 8192)]
