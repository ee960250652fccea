import math

import numpy as np
import pytest

from loanlens.llm import bidiagonal, jobs, whitening


def levels_of(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(64 * float(x)) + 1_000_000 for x in vector]


def check_against_eigenvectors(rows, vectors):
    """Compare whitened rows with the covariance's own eigenvectors, which may point either way."""
    levels = {vec_id: levels_of(vector) for vec_id, vector in vectors}
    levels = {vec_id: row for vec_id, row in levels.items() if row is not None}
    fitted = np.array(sorted(set(map(tuple, levels.values()))))
    sums = [int(x) for x in fitted.sum(axis=0)]
    centred = fitted - np.array(sums) / len(fitted)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fitted))
    values, directions = values[::-1], directions[:, ::-1]
    signs = {}
    assert len({(row.vec_id, row.component) for row in rows}) == len(rows)
    assert {row.vec_id for row in rows} == set(levels)
    for row in rows:
        place = row.component - 1
        own = levels[row.vec_id]
        assert row.n == len(fitted)
        assert row.deviation == sum((len(fitted) * x - s) ** 2 for x, s in zip(own, sums))
        expected = (np.array(own) - np.array(sums) / len(fitted)) @ directions[:, place] / math.sqrt(values[place])
        if abs(expected) > 1e-3:
            signs.setdefault(place, math.copysign(1, expected * row.whitened))
        assert row.whitened == pytest.approx(signs.get(place, 1) * expected, abs=1e-6)
        assert row.explained == pytest.approx(values[place] / values.sum(), rel=1e-9)
        assert 0 <= row.identity_error < 1e-9


def test_embeddings_table(spark, sf001):
    vectors = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows = jobs.whitened_embeddings(spark, sf001).collect()
    assert len(rows) == 16 * len(vectors)
    check_against_eigenvectors(rows, vectors)


def test_odd_vectors_and_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", 2)
    rng = np.random.default_rng(3)
    vectors = [(n, [float(x) for x in rng.normal(size=5) * [5, 4, 3, 2, 1]]) for n in range(60)]
    vectors += [(100 + n, vectors[7][1]) for n in range(40)]
    vectors += [(200, None), (201, [0.1, None, 0.2, 0.3, 0.1]), (202, [float("nan")] * 5), (203, [float("inf")] * 5)]
    frame = spark.createDataFrame([(*row, row[0]) for row in vectors], "vec_id long, embedding array<double>, levels int")
    frame.repartition(12).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 5 * 100
    check_against_eigenvectors(rows, vectors)


@pytest.mark.parametrize("vectors", [[], [(1, [0.5, 1.0])], [(1, [0.5]), (2, [0.5])], [(1, None)], [(1, [])]])
def test_nothing_varies(spark, tmp_path, vectors):
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("kind", ["random", "equal", "repeated", "low rank", "graded"])
def test_directions_of_small_matrices(kind):
    rng = np.random.default_rng(11)
    turned, turned_too = (np.linalg.qr(rng.normal(size=(24, 24)))[0] for _ in range(2))
    spread = {"random": rng.uniform(1, 9, 24), "equal": np.ones(24), "repeated": np.repeat([5.0, 3.0, 1.0], 8),
              "low rank": np.where(np.arange(24) < 3, 2.0, 0.0), "graded": 10.0 ** -np.arange(24)}[kind]
    matrix = turned * spread @ turned_too
    values, directions = bidiagonal.leading_directions(matrix, 10)
    expected = np.sort(spread)[::-1] ** 2
    assert len(values) == min(10, np.count_nonzero(spread))
    assert np.allclose(values, expected[:len(values)], rtol=1e-9, atol=1e-13)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-11 * expected[0])
