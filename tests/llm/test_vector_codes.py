import hashlib
import math

import numpy as np

from loanlens.llm import jobs, vector_codes


def brute_force(vectors):
    """Codes by comparing every part with every entry in every round."""
    kept = {vec_id: [math.floor(4096 * float(x)) for x in vector] for vec_id, vector, _ in vectors
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    labels = {vec_id: label for vec_id, _, label in vectors}
    ids = sorted(kept)
    parts = np.array([kept[vec_id] for vec_id in ids]).reshape(len(ids), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for step in range(7):
        squares = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if step < 6:
            for part in range(8):
                for entry in range(books.shape[1]):
                    members = parts[codes[:, part] == entry, part]
                    if len(members):
                        books[part, entry] = members.sum(axis=0) // len(members)
    errors = squares.min(axis=2).sum(axis=1).tolist()
    per_label = {}
    for vec_id, error in zip(ids, errors):
        per_label[labels[vec_id]] = per_label.get(labels[vec_id], 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(vec_id, "".join(f"{entry:02x}" for entry in row), error, per_label[labels[vec_id]], digest)
            for vec_id, row, error in zip(ids, codes, errors)]


def test_embeddings_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    found = sorted(tuple(row) for row in jobs.compressed_embeddings(spark, sf001).collect())
    assert found == brute_force([(row.vec_id, row.embedding, row.label) for row in rows])


def test_odd_vectors_and_ties(spark, tmp_path):
    rng = np.random.default_rng(9)
    vectors = [(n, [float(x) for x in rng.integers(-2, 3, 16) / 4], None if n % 4 == 0 else n % 3) for n in range(150)]
    vectors += [(500, None, 1), (501, [None] * 16, 1), (502, [float("nan")] * 16, 1), (-1, [float("-inf")] * 16, 1)]
    frame = spark.createDataFrame([(*row, "x") for row in vectors],
                                  "vec_id long, embedding array<float>, label int, codes string")
    frame.repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(tuple(row) for row in jobs.compressed_embeddings(spark, str(tmp_path)).collect()) == brute_force(vectors)


def test_few_vectors_repeated_ids_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [1.0] * 8), (1, [1.0] * 8), (1, [0.5] * 8), (None, [2.0] * 8), (3, [3.0] * 5)]
    found, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert codebooks.shape == (8, 2, 1)
    assert sorted((row.vec_id or 0, row.codes[0]) for row in found.collect()) == [(0, 1), (1, 0), (1, 0), (1, 0), (3, 1)]
    for few in ([], [(1, None)]):
        found, codebooks = vector_codes.compress_vectors(spark.createDataFrame(few, schema))
        assert found.collect() == [] and codebooks.size == 0


def test_bounds_settle_parts_without_changing_results():
    rng = np.random.default_rng(4)
    centres = rng.integers(-4000, 4000, (12, 6))
    values = centres[rng.integers(0, 12, 3000)] + rng.integers(-300, 300, (3000, 6))
    history = [values[:12].astype(np.int64)]
    state = vector_codes.PartState(np.zeros(3000, np.int8), np.zeros(3000, np.int8), np.full(3000, -np.inf, np.float32))
    compared = []
    for _ in range(8):
        state, errors, open_rows = vector_codes.reassign(values, state, history)
        squares = ((values[:, None] - history[-1]) ** 2).sum(axis=2)
        assert np.array_equal(state.codes, squares.argmin(axis=1)) and np.array_equal(errors, squares.min(axis=1))
        compared.append(len(open_rows))
        sizes = np.bincount(state.codes, minlength=12)
        history.append(np.array([values[state.codes == entry].sum(axis=0) // size if size else history[-1][entry]
                                 for entry, size in enumerate(sizes)]))
    assert compared[0] == 3000 and compared[-1] < 300
