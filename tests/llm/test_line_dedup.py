import random

from loanlens.llm.line_dedup import SHORTEST_EDITED, remove_repeated_lines
from tests.llm.rows import documents, stored_texts


def within_one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b:
        return True
    if len(a) < SHORTEST_EDITED or len(a) - len(b) > 1:
        return False
    same = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1:] == b[same + (len(a) == len(b)):]


def expected(texts):
    """Every line compared with all earlier ones."""
    earlier, rows = [], {}
    for doc_id, text in sorted(texts):
        kept, gone = [], 0
        for line in [] if text is None else text.split("\n"):
            words = line.encode().split()
            if words and any(within_one_edit(words, other) for other in earlier):
                gone += 1
            else:
                kept.append(line)
            if words:
                earlier.append(words)
        rows[doc_id] = (gone, None if text is None else "\n".join(kept))
    return rows


def results(df):
    return {row.doc_id: (row.n_removed, row.text) for row in df.collect()}


def test_matches_brute_force_on_random_lines(spark):
    rng = random.Random(11)
    texts = ["\n".join(" ".join(rng.choices("abc", k=rng.choice([0, 1, 7, 8, 9, 10]))) for _ in range(rng.randrange(6)))
             for _ in range(80)]
    texts += [None, "", "\n\n", "word " * 5_000, "word " * 5_001, texts[0]]
    assert results(remove_repeated_lines(documents(spark, texts, 5))) == expected(list(enumerate(texts)))


def test_matches_brute_force_on_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = results(remove_repeated_lines(docs.repartition(4)))
    assert found == expected(stored_texts(spark, sf0001))


def test_a_removed_line_removes_lines_of_other_partitions(spark):
    words = "all of these words stand in every line".split()
    texts = [" ".join(words[:at] + ["more"] + words[at:]) for at in (2, 6)]
    texts.insert(1, " ".join(words))
    docs = documents(spark, texts, 1)
    apart = docs.where("doc_id < 2").union(docs.where("doc_id = 2"))
    found = results(remove_repeated_lines(apart))
    assert found == expected(list(enumerate(texts))) and [found[n][0] for n in range(3)] == [0, 1, 1]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, ["a"]).limit(0)).count() == 0
