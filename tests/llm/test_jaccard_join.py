import random
from itertools import combinations

import numpy as np
import pytest

from loanlens.llm import jaccard_join
from tests.llm.rows import documents, stored_texts


def shingles(text):
    words = [word.lower() for word in (text or "").encode().split()]
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """All pairs of documents compared, then linked ones merged."""
    sets = {doc_id: shingles(text) for doc_id, text in texts}
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc_id: low if own == high else own for doc_id, own in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def results(df):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


@pytest.mark.parametrize("frequent", [2, 16])
def test_matches_brute_force_on_edited_copies(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng = random.Random(frequent)
    texts = [None, "", " ", "one", "One", "one two three four", "é\x85ü"]
    for _ in range(12):
        base = [rng.choice("abcdefghij") * 2 for _ in range(rng.randrange(5, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(50)}"
            texts.append(" ".join(copy))
    found = results(jaccard_join.near_duplicates(documents(spark, texts)))
    assert found == expected(list(enumerate(texts)))


def test_matches_brute_force_on_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert results(jaccard_join.near_duplicates(docs)) == expected(stored_texts(spark, sf0001))


def test_similar_texts_are_linked_without_identifiers(spark):
    text = " ".join(f"word{n}" for n in range(100))
    rows = [(None, text), (4, text + " more"), (None, "another text of more than five words"), (None, text + " and more"),
            (7, text), (7, "other words under an identifier used before")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 96, 4), (4, 97, 4), (None, 3, None), (None, 98, 4), (7, 96, 4), (7, 3, 7)]))


def test_near_duplicates_are_removed_by_identifier_and_text(spark):
    text = " ".join(f"word{n}" for n in range(100))
    rows = [(1, text), (2, text + " more"), (2, "a text that only this row has"), (None, "x " + text)]
    left = jaccard_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(left) == 2 and (2, "a text that only this row has") in [tuple(row) for row in left]


def test_parity_bits_never_show_more_differences_than_there_are():
    rng = random.Random(3)
    for size in (0, 1, 40, 300, 1200, 5000):
        one = {rng.getrandbits(64) for _ in range(size)}
        other = set(list(one)[size // 9:]) | {rng.getrandbits(64) for _ in range(size // 7)}
        bits = [jaccard_join.parity_bits(np.array(sorted(shingles), np.uint64))[1] for shingles in (one, other)]
        assert 0.8 * len(one ^ other) <= jaccard_join.differing_bits(*bits) <= len(one ^ other)


def test_whole_sets_are_read_for_similar_texts_only(spark, monkeypatch):
    """Long texts that share a passage are told apart by their parity bits."""
    asked = []
    whole_sets = jaccard_join.whole_sets
    monkeypatch.setattr(jaccard_join, "whole_sets", lambda docs, sources: (
        asked.extend(row[0] for row in sources.collect()), whole_sets(docs, sources))[1])
    passage = " ".join(f"shared{n}" for n in range(600))
    texts = [f"{passage} " + " ".join(f"own{number}of{n}" for n in range(1400)) for number in range(12)]
    found = results(jaccard_join.near_duplicates(documents(spark, [*texts, texts[5] + " more"])))
    assert {row[1] for row in found.values()} == set(range(12)) and found[12][1] == 5
    assert set(asked) == {5, 12}


def test_copies_of_a_text_are_one_member_of_their_keys(spark):
    text = " ".join(f"word{n}" for n in range(100))
    docs = documents(spark, [text, text + " more"] * 20, parts=8)
    members, _ = jaccard_join.shared_keys(jaccard_join.index_postings(docs, np.array([], np.uint64)))
    assert members.count() == members.distinct().count() > 0


def test_sets_that_share_many_keys_are_paired_once(spark):
    rng = random.Random(5)
    keys = {number: {rng.randrange(60) for _ in range(15)} for number in range(40)}
    keys |= {number: set(range(100, 900)) for number in (98, 99)}
    rows = [(key, number, number, (100, [0] * jaccard_join.PARITY_WORDS)) for number in keys for key in keys[number]]
    members = spark.createDataFrame(rows, "key long, set_id long, component long, "
                                          "traits struct<size: long, parity: array<long>>")
    found = [tuple(row) for row in jaccard_join.crossing_sets(members).collect()]
    assert set(found) == {(a, b) for a, b in combinations(sorted(keys), 2) if keys[a] & keys[b]}
    assert found.count((98, 99)) == 1
