"""Near-duplicate documents by an exact Jaccard join of word shingles.

A document is the set of its distinct shingles.  Two sets reach the similarity
only if they share a shingle among the first few of each in a common order,
the prefix.  Rare shingles come first in that order and are index keys on their
own.  Frequent ones would bring together far too many documents, so for them
the prefix is extended and pairs of neighbouring frequent shingles are the
keys: similar sets differ in too few shingles to interrupt every pair.

Documents with equal sets are joined as one.  Within a key, sets are compared
with a pivot first, the one with the fewest shingles of its own; only sets left
in different components are compared with each other.  Parity bits of the sets
rule out nearly all dissimilar pairs by proof.  Only for the rest are texts read
again, to verify the pairs on their whole sets.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.components import connected_components
from loanlens.llm.storage import ScratchTables, free_shuffle_files, stored
from loanlens.llm.texts import byte_texts, id_and_text, map_columns, map_tuples, schema_with_id
from loanlens.llm.word_hashes import hash_runs, hash_words, spread

SHINGLE = 5
#: Least similarity in percent.
SIMILARITY = 80
#: Shingles found again this often within partitions count as frequent.
FREQUENT = 16
#: The most frequent ones are sent to every executor, 8 bytes each.  Any list gives right results.
MOST_FREQUENT = 1_000_000
#: Shingles of a partition among which repeats are looked for at a time.
SHINGLES_AT_ONCE = 1_000_000
#: Distinct sets of a partition that are indexed once; later repeats only cost time.
SETS_REMEMBERED = 1_000_000
#: Keys of frequent shingles are split by set, to spread large groups of near copies.
SALTS = 32
#: Keys of a set that are looked at to tell whether a pair was formed before.  Any number gives right results.
KEYS_BEFORE = 8
#: Parity bits that every set has, as 64-bit integers.
PARITY_WORDS = 4


def shingle_set(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of the whole text if it has fewer words."""
    hashes = hash_words((text or b"").lower().split())
    runs = np.sort(hash_runs(hashes, min(size, len(hashes)) or 1))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


def set_number(shingles: np.ndarray) -> int:
    """A signed 64-bit identifier that equal sets share."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def parity_bits(shingles: np.ndarray) -> tuple[list[int], bytes]:
    """For each of the bits, whether an odd number of shingles falls on it.

    A shingle that only one of two sets has changes one bit, so the sets
    differ in at least as many shingles as their bits do.  The first value has
    ``PARITY_WORDS`` integers for any set.  The second has at least two bits
    per shingle, a power of two, so that few changes hide each other.
    """
    short = PARITY_WORDS * 64
    size = max(short, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    few = odd.reshape(-1, short).sum(axis=0) & 1
    return np.packbits(few.astype(np.uint8)).view(np.int64).tolist(), np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """How many parity bits of two sets differ, after folding the longer bits to the length of the shorter."""
    size = 8 * min(len(one), len(other))
    folded = []
    for bits in (one, other):
        value, width = int.from_bytes(bits), 8 * len(bits)
        while width > size:
            width //= 2
            value = (value >> width) ^ (value & ((1 << width) - 1))
        folded.append(value)
    return (folded[0] ^ folded[1]).bit_count()


def may_be_similar(one: str, other: str, similarity: int = SIMILARITY) -> F.Column:
    """False if sizes or parity bits, in the structs of these names, prove two sets too different."""
    size, beyond = F.col(f"{one}.size"), F.col(f"{other}.size")
    differing = sum((F.bit_count(F.col(f"{one}.parity")[at].bitwiseXOR(F.col(f"{other}.parity")[at]))
                     for at in range(PARITY_WORDS)), F.lit(0))
    return ((F.least(size, beyond) * 100 >= F.greatest(size, beyond) * similarity)
            & (differing * (100 + similarity) <= (size + beyond) * (100 - similarity)))


def _sets_of(batches):
    """``doc_id``, set number and shingles of each document."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
            shingles = shingle_set(text)
            yield doc_id, set_number(shingles), shingles


def document_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``set_id``, ``n_shingles`` and parity bits per document, and the frequent shingles in order."""
    def rows_of(batches):
        seen, held, size = set(), [], 0

        def repeats():
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            for shingle, count in zip(found[counts > 1].view(np.int64).tolist(), counts[counts > 1].tolist()):
                yield None, None, None, None, None, shingle, count

        for doc_id, set_id, shingles in _sets_of(batches):
            yield doc_id, set_id, len(shingles), *parity_bits(shingles), None, None
            if set_id not in seen and len(shingles):
                seen.add(set_id)
                held.append(shingles)
                size += len(shingles)
                if size > SHINGLES_AT_ONCE:
                    yield from repeats()
                    seen, held, size = set(), [], 0
        if held:
            yield from repeats()

    columns = "set_id long, n_shingles long, parity array<long>, bits binary, shingle long, uses long"
    found = stored(map_tuples(id_and_text(docs), schema_with_id(docs, columns), rows_of), "shingle-sets")
    frequent = (found.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("uses").alias("uses"))
                .where(F.col("uses") >= FREQUENT).orderBy(F.desc("uses"), "shingle").limit(MOST_FREQUENT)
                .select("shingle").toPandas()["shingle"].to_numpy(np.int64))
    return found.where("shingle IS NULL").drop("shingle", "uses"), np.sort(frequent.view(np.uint64))


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray,
                similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Index keys of a set: single rare shingles, pairs of frequent ones, and the number of rare shingles."""
    n = len(shingles)
    places = np.searchsorted(frequent, shingles)
    known = np.zeros(n, bool)
    inside = places < len(frequent)
    known[inside] = frequent[places[inside]] == shingles[inside]
    rare, common = shingles[~known], shingles[known]
    spare = n - -(-n * similarity // 100)
    singles, pairs = rare[:spare + 1], common[:0]
    if len(rare) <= spare:
        differing = n * (100 - similarity) // similarity
        reach = common[:max(0, spare + differing + 2 - len(rare))]
        pairs = spread(reach[:-1] * np.uint64(3) + reach[1:])
    return (singles, pairs, len(rare)) if n > 1 else (common[:0], common[:0], len(rare))


def index_postings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``key``, ``salt`` (-1 for rare shingles), ``set_id`` and ``own``, its number of rare shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def columns_of(batches):
        seen, parts = set(), []
        for _, set_id, shingles in _sets_of(batches):
            if set_id in seen:
                continue
            if len(seen) < SETS_REMEMBERED:
                seen.add(set_id)
            singles, pairs, own = prefix_keys(shingles, shared.value)
            keys = np.concatenate([singles, pairs]).view(np.int64)
            salts = np.full(len(keys), -1, np.int32)
            salts[len(singles):] = set_id % SALTS
            parts.append((keys, salts, np.full(len(keys), set_id), np.full(len(keys), own, np.int32)))
            if len(parts) == 500:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts = []
        if parts:
            yield tuple(map(np.concatenate, zip(*parts)))

    return map_columns(id_and_text(docs), StructType.fromDDL("key long, salt int, set_id long, own int"), columns_of)


def shared_keys(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that share their keys with others, and links of each to the pivot of its key.

    The first frame has ``key`` and ``set_id``, once for each set however many
    documents have it.  A salted key has a pivot per salt, and these are linked
    with the first of them.
    """
    entry = F.struct("own", "set_id")
    group = Window.partitionBy("key", "salt")
    members = stored(
        postings.withColumns({"pivot": F.min(entry).over(group), "last": F.max(entry).over(group)})
        .where("salt >= 0 OR pivot != last").select("key", "salt", "set_id", "pivot").distinct(), "members")
    pivots = members.where("salt >= 0").select("key", "pivot").distinct()
    first = pivots.groupBy("key").agg(F.min("pivot").alias("first"))
    links = members.select("set_id", F.col("pivot.set_id").alias("pivot")).union(
        pivots.join(first, "key").select("pivot.set_id", "first.set_id"))
    return members.select("key", "set_id"), _pairs(links, "set_id", "pivot")


def _pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def shared_sets(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id``, ``traits``, ``bits`` and ``source``, a document that has the set, for each ``set_id`` in ``wanted``."""
    found = sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("source"), F.first(F.struct(F.col("n_shingles").alias("size"), "parity")).alias("traits"),
        F.first("bits").alias("bits"))
    return stored(found, "shared-sets")


def whole_sets(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` (sorted 64-bit hashes) of the documents whose identifiers are in ``source``.

    Documents that share an identifier, or have none, bring sets that nobody
    asked for, which do no harm.
    """
    texts = id_and_text(docs).join(sources, F.col("doc_id").eqNullSafe(F.col("source")), "left_semi")

    def rows_of(batches):
        for _, set_id, shingles in _sets_of(batches):
            yield set_id, shingles.tobytes()

    return map_tuples(texts, StructType.fromDDL("set_id long, shingles binary"), rows_of)


def fitting_pairs(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs ``a``, ``b`` that sizes and parity bits don't prove too different."""
    traits = sets.select("set_id", "traits")
    bits = sets.select("set_id", "bits", F.col("traits.size").alias("size"))
    possible = (pairs.join(traits.toDF("a", "one"), "a").join(traits.toDF("b", "other"), "b")
                .where(may_be_similar("one", "other", similarity)).select("a", "b"))
    joined = (possible.join(bits.toDF("a", "bits_a", "size_a"), "a").join(bits.toDF("b", "bits_b", "size_b"), "b")
              .select("a", "b", "bits_a", "bits_b", (F.col("size_a") + F.col("size_b")).alias("sizes")))

    def rows_of(batches):
        for batch in batches:
            for a, b, one, other, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                if differing_bits(one, other) * (100 + similarity) <= sizes * (100 - similarity):
                    yield a, b

    return map_tuples(joined, StructType.fromDDL("a long, b long"), rows_of)


def similar_pairs(docs: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets reach the similarity."""
    def rows_of(batches):
        for batch in batches:
            for a, b, one, other in zip(*(column.to_pylist() for column in batch.columns)):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(one) + len(other) - len(np.union1d(one, other))
                if 100 * both >= similarity * (len(one) + len(other) - both):
                    yield a, b

    with ScratchTables(docs.sparkSession) as scratch:
        fitting = scratch.store(fitting_pairs(pairs, sets, similarity), "fitting-pairs")
        used = fitting.select(F.col("a").alias("set_id")).union(fitting.select("b")).distinct()
        # Stored first, so that texts are not shuffled to meet a list of identifiers that fits every executor.
        sources = scratch.store(sets.join(used, "set_id", "left_semi").select("source").distinct(), "set-sources")
        whole = scratch.store(whole_sets(docs, sources), "whole-sets")
        joined = (fitting.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
                  .select("a", "b", "left", "right"))
        found = stored(map_tuples(joined, StructType.fromDDL("a long, b long"), rows_of), "similar")
    free_shuffle_files(docs.sparkSession)
    return found


def _apart(members: DataFrame, components: DataFrame, traits: DataFrame) -> DataFrame:
    """Members of keys whose sets lie in several components, with their component and traits."""
    placed = members.join(components, members.set_id == components.node, "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("component"))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    return stored(placed.join(split, "key").join(traits, "set_id"), "apart")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable by links, its own included).  A null
    text, or one without words, has no shingles and is linked with nothing.
    Rows that repeat a text are linked with each other.
    """
    sets, frequent = document_sets(docs)
    members, candidates = shared_keys(index_postings(docs, frequent))
    free_shuffle_files(docs.sparkSession)
    shared = shared_sets(sets, members.select("set_id").distinct())
    candidates = stored(candidates, "candidates")
    free_shuffle_files(docs.sparkSession)
    links = similar_pairs(docs, candidates, shared)
    components = connected_components(links)
    for pairs_of in (_component_pivots, _all_across):
        members = _apart(members, components, shared.select("set_id", "traits"))
        more = stored(pairs_of(members).join(candidates, ["a", "b"], "left_anti"), "candidates")
        candidates = candidates.union(more)
        free_shuffle_files(docs.sparkSession)
        links = links.union(similar_pairs(docs, more, shared))
        components = connected_components(links)
        members = members.select("key", "set_id")
    grouped = (sets.join(components, sets.set_id == components.node, "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _component_pivots(members: DataFrame) -> DataFrame:
    """Possible links of every set to one set of another component that has its key."""
    chosen = members.groupBy("key", "component").agg(
        F.min_by(F.struct("set_id", "traits"), F.xxhash64("set_id")).alias("pivot"))
    first = chosen.groupBy("key").agg(F.min_by(F.struct("component", "pivot"), "component").alias("first"))
    first = first.select("key", F.col("first.component").alias("beyond"), F.col("first.pivot.set_id").alias("other"),
                         F.col("first.pivot.traits").alias("traits_beyond"))
    crossing = members.join(first, "key").where((F.col("component") != F.col("beyond"))
                                                & may_be_similar("traits", "traits_beyond"))
    return _pairs(crossing, "set_id", "other")


def _all_across(members: DataFrame) -> DataFrame:
    """All pairs of sets that share a key, lie in different components and may be similar."""
    return _pairs(crossing_sets(members), "set_id", "other")


def crossing_sets(members: DataFrame) -> DataFrame:
    """``set_id`` and ``other`` for the pairs of ``_all_across``, most of them once.

    Sets that share a key often share thousands.  A pair is left out at a key
    if both sets also have one of the few keys before it in common.  At the
    first key that they share, there is none, so no pair is lost.
    """
    latest = Window.partitionBy("set_id").orderBy("key").rowsBetween(-KEYS_BEFORE, -1)
    members = members.withColumn("before", F.collect_list("key").over(latest))
    others = members.select("key", F.col("set_id").alias("other"), F.col("component").alias("beyond"),
                            F.col("traits").alias("traits_beyond"), F.col("before").alias("before_beyond"))
    return members.join(others, "key").where(
        (F.col("component") < F.col("beyond")) & may_be_similar("traits", "traits_beyond")
        & ~F.arrays_overlap("before", "before_beyond")).select("set_id", "other")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``, all columns unchanged.

    Documents that share a ``doc_id``, or have none, are told apart by their text.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    dropped = (near_duplicates(docs.select(key.alias("doc_id"), "text")).where("doc_id != component_id")
               .select(F.col("doc_id").alias("_dropped")))
    return docs.join(dropped, key == F.col("_dropped"), "left_anti")
