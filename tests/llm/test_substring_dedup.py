import random

from loanlens.llm import earlier_parts
from loanlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.rows import documents, stored_texts


def expected(texts, window):
    """Every window looked up in a dictionary of first places."""
    words = {doc_id: (text or "").encode().split() for doc_id, text in texts}
    first = {}
    for doc_id in sorted(words):
        for start in range(len(words[doc_id]) - window + 1):
            first.setdefault(tuple(words[doc_id][start:start + window]), (doc_id, start))
    rows = {}
    for doc_id, own in words.items():
        gone = {at for start in range(len(own) - window + 1)
                if first[tuple(own[start:start + window])] != (doc_id, start) for at in range(start, start + window)}
        rows[doc_id] = (len(own), len(gone), b" ".join(w for at, w in enumerate(own) if at not in gone).decode())
    return rows


def results(df):
    return {row.doc_id: (row.n_words, row.n_removed, row.text) for row in df.collect()}


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", "a " * 500, "a\t b\n" * 9, "é\x85ü " * 12, texts[3], texts[3]]
    docs = documents(spark, texts, 5)
    assert results(remove_repeated_passages(docs, 6)) == expected(list(enumerate(texts)), 6)


def test_matches_brute_force_on_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = results(remove_repeated_passages(docs.repartition(4)))
    assert found == expected(stored_texts(spark, sf0001), 20)
    assert any(removed for _, removed, _ in found.values())


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["one two three four"] * 2)
    twice = docs.union(docs)
    assert sorted(row.n_removed for row in remove_repeated_passages(twice, 3).collect()) == [0, 0, 4, 4]
    assert remove_repeated_passages(docs.limit(0), 3).count() == 0


def test_packed_numbers_round_trip():
    import numpy as np
    for kind in (np.int32, np.int64):
        values = np.array([5, -3, np.iinfo(kind).max, np.iinfo(kind).min, 0], kind)
        assert (earlier_parts._unpack(earlier_parts._pack(values), kind) == values).all()
