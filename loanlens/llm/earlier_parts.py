"""Parts of documents that repeat, or nearly repeat, an earlier part.

A part is anything numbered within its document, such as a line or the words
from one place on.  It has one or more hashed keys.  A part is superseded when
an earlier part (smaller ``doc_id``, or the same document and a smaller number)
has the same key.

Each task first settles what repeats within its own documents and sends on only
the earliest part of every key and tag.  However often a part occurs, a key and
tag therefore arrive at most once per block of documents.  Keys travel in packed arrays, one
row per block and bin, because single rows would take several times the space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.llm.texts import byte_texts, map_tuples

#: Keys that a task sorts at a time.
KEYS_AT_ONCE = 2_000_000
#: Tag of a key made from a whole part; other tags tell which word was left out.
WHOLE = -1
_NEVER = np.iinfo(np.int64).max
_PACKED = "bin int, settled boolean, keys binary, tags binary, rows binary, parts binary, places binary, versions binary"

#: For one text: keys (unsigned 64-bit), tags and part numbers.
KeysOf = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Positions of all keys that occur more than once."""
    by_key = np.argsort(keys)
    equal = keys[by_key][1:] == keys[by_key][:-1]
    return np.sort(by_key[np.append(equal, False) | np.append(False, equal)]) if len(keys) else by_key


def superseded(keys: np.ndarray, tags: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an earlier match, and which can supersede what no earlier entry does.

    ``order`` is smaller for earlier parts.  Entries match if key and tag are
    equal, or if the keys are equal and one of the two stands for a whole part.
    The earliest whole part of a key matches every tag, so it can supersede
    others even if it has an earlier match itself.
    """
    late, needed = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    shared = repeated(keys)
    if not len(shared):
        return late, needed
    shared = shared[np.lexsort((order[shared], tags[shared], keys[shared]))]
    keys, tags, order = keys[shared], tags[shared], order[shared]
    firsts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (tags[1:] != tags[:-1])))
    sizes = np.diff(np.append(firsts, len(keys)))
    earliest, whole = order[firsts], tags[firsts] == WHOLE
    starts = np.flatnonzero(np.append(True, keys[firsts][1:] != keys[firsts][:-1]))
    groups = np.diff(np.append(starts, len(firsts)))
    first_whole = np.minimum.reduceat(np.where(whole, earliest, _NEVER), starts)
    first_other = np.minimum.reduceat(np.where(whole, _NEVER, earliest), starts)
    across = np.where(whole, np.repeat(first_other, groups), np.repeat(first_whole, groups))
    late[shared] = np.repeat(np.minimum(earliest, across), sizes) < order
    needed[shared] = ~late[shared] | (tags == WHOLE) & (np.repeat(earliest, sizes) == order)
    return late, needed


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, stored byte plane by byte plane and compressed."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _messages(bins: np.ndarray, settled: bool, keys, tags, rows, parts, places, versions) -> Iterator[tuple]:
    """One packed row per bin; ``rows`` are ascending and point into ``places`` and ``versions``."""
    if bins.max() < 1 << 16:
        bins = bins.astype(np.uint16)  # sorted much faster
    by_bin = np.argsort(bins, kind="stable")
    ordered = bins[by_bin]
    bounds = np.append(np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])), len(bins))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        chosen = by_bin[begin:end]
        own = rows[chosen]
        new = np.append(True, own[1:] != own[:-1])
        used, own = own[new], np.cumsum(new) - 1
        yield (int(bins[chosen[0]]), settled, b"" if settled else keys[chosen].tobytes(),
               b"" if settled else _pack(tags[chosen]), _pack(own.astype(np.int32)), _pack(parts[chosen]),
               _pack(places[used]), _pack(versions[used]))


def _entries(table: pa.Table, settled: bool) -> list[np.ndarray]:
    """Keys, tags, parts, places and versions of all packed rows."""
    columns = [[np.array([], kind)] for kind in (np.uint64, np.int32, np.int32, np.int64, np.int32)]
    for row in zip(*(table[name] for name in ("keys", "tags", "rows", "parts", "places", "versions"))):
        keys, tags, rows, parts, places, versions = (value.as_py() for value in row)
        rows = _unpack(rows, np.int32)
        if not settled:
            columns[0].append(np.frombuffer(keys, np.uint64))
            columns[1].append(_unpack(tags, np.int32))
        columns[2].append(_unpack(parts, np.int32))
        columns[3].append(_unpack(places, np.int64)[rows])
        columns[4].append(_unpack(versions, np.int32)[rows])
    return [np.concatenate(column) for column in columns]


def _settle(keys, tags, rows, parts, places, versions, bins: int, send: bool) -> Iterator[tuple]:
    """Messages about the superseded parts and, with ``send``, the keys that can supersede parts elsewhere."""
    ranks = np.unique(places, return_inverse=True)[1].astype(np.int64)
    late, needed = superseded(keys, tags, ranks[rows] << 32 | parts)
    if late.any():
        # All findings about a document meet in the bin of its identifier.
        yield from _messages((places[rows[late]] % bins).astype(np.int32), True, None, None,
                             rows[late], parts[late], places, versions)
    if send and needed.any():
        yield from _messages((keys[needed] % np.uint64(bins)).astype(np.int32), False, keys[needed], tags[needed],
                             rows[needed], parts[needed], places, versions)


def with_superseded_parts(docs: DataFrame, keys_of: KeysOf) -> DataFrame:
    """``doc_id``, ``text`` and ``found``: arrays of 32-bit numbers of the superseded parts.

    One row per input row.  A null ``doc_id`` comes after all others.  Rows
    that repeat a ``doc_id`` and text do not supersede each other.
    """
    named = docs.select("doc_id", F.col("text").cast("string").alias("text")).select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NEVER)).alias("place"),
        F.hash("text").alias("version"))
    bins = 2 * max(1, named.rdd.getNumPartitions())

    def settle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        block, size = [], 0

        def settled():
            parts = [np.concatenate(column) for column in zip(*(entries for entries, _, _ in block))]
            rows = np.repeat(np.arange(len(block), dtype=np.int32), [len(entries[0]) for entries, _, _ in block])
            places = np.array([place for _, place, _ in block], np.int64)
            versions = np.array([version for _, _, version in block], np.int32)
            return _settle(parts[0], parts[1], rows, parts[2], places, versions, bins, send=True)

        for batch in batches:
            for text, place, version in zip(byte_texts(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:])):
                entries = keys_of(text or b"")
                if len(entries[0]):
                    block.append((entries, place, version))
                    size += len(entries[0])
                if size >= KEYS_AT_ONCE:
                    yield from settled()
                    block, size = [], 0
        if block:
            yield from settled()

    schema = docs.sparkSession.createDataFrame([], _PACKED).schema
    packed = map_tuples(named.select("text", "place", "version"), schema, settle_blocks)

    def settle_bin(table: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema

        done = table.filter(table["settled"])
        keys, tags, parts, places, versions = _entries(table.filter(pa.compute.invert(table["settled"])), False)
        shared = repeated(keys)
        keys, tags, parts, places, versions = (x[shared] for x in (keys, tags, parts, places, versions))
        rows = np.arange(len(keys), dtype=np.int32)
        found = list(_settle(keys, tags, rows, parts, places, versions, bins, send=False))
        arrow = to_arrow_schema(schema)
        fresh = pa.table([pa.array(column, field.type) for column, field in zip(zip(*found), arrow)],
                         schema=arrow) if found else arrow.empty_table()
        return pa.concat_tables([done.select(arrow.names).cast(arrow), fresh])

    def by_document(table: pa.Table) -> pa.Table:
        _, _, parts, places, versions = _entries(table, True)
        order = np.lexsort((parts, versions, places))
        parts, places, versions = parts[order], places[order], versions[order]
        starts = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (versions[1:] != versions[:-1])))
        return pa.table({"place": places[starts], "version": versions[starts],
                         "found": pa.array([np.unique(some).tobytes() for some in np.split(parts, starts[1:])],
                                           pa.binary())})

    found = (packed.groupBy("bin").applyInArrow(settle_bin, schema)
             .groupBy("bin").applyInArrow(by_document, "place long, version int, found binary"))
    # Stored first, so that whole texts are shuffled only if the findings are too large to be sent to them.
    found = stored(found, "repeated-parts")
    return named.join(found, ["place", "version"], "left").select("doc_id", "text", "found")
