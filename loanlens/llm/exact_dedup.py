"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition turns its texts into one run: a digest-ordered list holding,
for each digest, how many rows have it and which identifier is to be kept.
Rounds then merge ``fan_in`` neighbouring runs at a time.  At every level a
digest has at most ``fan_in`` entries in a merge, however many copies a text
has, so one text that makes up a third of the corpus never meets in one task.

Texts are equal when they are identical after lower-casing A-Z; the proof of
equality is the SHA-256 digest together with the length in bytes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.texts import byte_texts, id_and_text, map_tuples, schema_with_id
from loanlens.session import cut_lineage

#: Runs merged into one per round.
FAN_IN = 16


def text_digest(text: bytes | None) -> tuple[bytes, int]:
    """SHA-256 and length of a text in lower case."""
    lowered = (text or b"").lower()  # bytes.lower() changes A-Z only
    return hashlib.sha256(lowered).digest(), len(lowered)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the lower-cased text) and ``n_bytes`` per row."""
    def rows_of(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                yield doc_id, *text_digest(text)

    return map_tuples(id_and_text(docs), schema_with_id(docs, "digest binary, n_bytes long"), rows_of)


def sorted_runs(digests: DataFrame, keep: str) -> DataFrame:
    """One digest-ordered run per partition, numbered by partition."""
    schema = schema_with_id(digests, "digest binary, n_bytes long, copies long, run int")

    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId()
        best = None
        for batch in batches:
            part = pa.Table.from_batches([batch]).append_column(
                "copies", pa.array([1] * batch.num_rows, pa.int64()))
            best = _merge(part if best is None else pa.concat_tables([best, part]), keep)
        if best is not None:
            best = best.append_column("run", pa.array([number] * best.num_rows, pa.int32()))
            yield from best.combine_chunks().to_batches()

    return digests.mapInArrow(run, schema)


def _merge(entries: pa.Table, keep: str) -> pa.Table:
    merged = entries.group_by(["digest", "n_bytes"]).aggregate([("doc_id", keep), ("copies", "sum")])
    return (merged.rename_columns({f"doc_id_{keep}": "doc_id", "copies_sum": "copies"})
            .select(["doc_id", "digest", "n_bytes", "copies"]).sort_by("digest"))


def merge_runs(runs: DataFrame, count: int, keep: str, fan_in: int = FAN_IN) -> DataFrame:
    """Merge ``count`` runs in rounds until one entry per digest is left."""
    best = F.max if keep == "max" else F.min
    while count > 1:
        count = -(-count // fan_in)
        runs = (runs.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).cast("int").alias("run"))
                .agg(best("doc_id").alias("doc_id"), F.sum("copies").alias("copies")))
    return runs


def find_copies(docs: DataFrame, keep: str = "max", fan_in: int = FAN_IN) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``max`` or
    ``min`` identifier of its group), ``group_size``, ``kept`` and ``digest``.
    A null text equals an empty one.  A null ``doc_id`` is kept only when no
    row of its group has an identifier; rows that repeat the kept identifier
    are all marked as kept.  An empty table gives an empty result.
    """
    digests = cut_lineage(text_digests(docs))
    groups = merge_runs(sorted_runs(digests, keep), digests.rdd.getNumPartitions(), keep, fan_in)
    copied = groups.where("copies > 1").select("digest", "n_bytes", F.col("doc_id").alias("best_id"), "copies")
    joined = digests.join(copied, ["digest", "n_bytes"], "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def without_copies(docs: DataFrame, keep: str = "max") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are told apart by identifier and text, so repeated or missing
    identifiers neither keep a copy nor cost another text.
    """
    found = (find_copies(docs, keep).where("group_size > 1").groupBy("doc_id", "digest")
             .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("NOT kept OR rows > 1"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest"), "kept")

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([text_digest(text)[0] for text in byte_texts(texts)], pa.binary())

    # Nondeterministic and never null, so that no filter for kept rows comes before the shuffle.  Both uses of the
    # judged rows then share it, and every text is hashed and shuffled once.
    hashed = F.coalesce(digest.asNondeterministic()(F.col("text").cast("string")), F.lit(b""))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", hashed.alias("digest"))
    judged = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")),
                       "left")
    # Rows that share the kept identifier and text are merged apart, so that all others need no grouping.
    repeated = (judged.where("kept").groupBy("doc_id", "digest")
                .agg(F.min_by("row", F.xxhash64("row.text")).alias("row")))
    return judged.where("kept IS NULL").select("row.*").union(repeated.select("row.*"))
