"""Keyed merges of new records into an existing table.

``upsert_latest`` keeps one row per key in a bucketed table: a merge
hash-partitions the batch into the table's buckets and full-outer-joins it to
them, so only the batch is shuffled.  ``replace_by_key`` works on tables
whose other rows must stay as they are, repeated ones included.  Both write
a finished new version before the table changes.  ``append_unseen`` adds the
rows that a log lacks and rewrites nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.catalog import ensure_database, table_location
from loanlens.sources.versions import publish


def table_buckets(spark: SparkSession, table: str) -> int | None:
    """The bucket count of an existing table, from its catalog description."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Num Buckets":
            return int(row[1])
    return None


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-null ``key``: the greatest ``order`` tuple wins, then the greatest row."""
    values = [c for c in df.columns if c != key]
    ranked = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order]))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(ranked.alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in values]))


def upsert_latest(spark: SparkSession, table: str, records: DataFrame, key: str, order: list[str],
                  buckets: int | None = None) -> DataFrame:
    """Insert new keys and replace existing ones when the record's ``order`` tuple is greater.

    A new table gets ``buckets`` buckets (default: the session's shuffle
    partition count, which a cluster sizes to its data); an existing table
    keeps its own count.  Merging the same records again, or in any batches
    and order, gives the same table.  Returns the table.
    """
    columns = records.columns
    exists = spark.catalog.tableExists(table)
    buckets = (table_buckets(spark, table) if exists else None) or buckets or int(
        spark.conf.get("spark.sql.shuffle.partitions"))
    incoming = latest_per_key(records.repartition(buckets, key), key, order)
    if exists:
        current = spark.table(table).select(*columns)
        joined = current.alias("cur").join(incoming.alias("new"), key, "full_outer")
        cur_rank = F.struct(*[F.col(f"cur.{c}") for c in order])
        new_rank = F.struct(*[F.col(f"new.{c}") for c in order])
        take_new = F.col(f"cur.{order[0]}").isNull() & F.col(f"new.{order[0]}").isNotNull()
        take_new = take_new | (F.col(f"new.{order[0]}").isNotNull() & (new_rank > cur_rank))
        merged = joined.select(key, *[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
                                      for c in columns if c != key])
    else:
        merged = incoming
    return publish(merged.select(*columns), table, key, buckets)


def append_unseen(spark: SparkSession, table: str, rows: DataFrame, key: str, source: str,
                  buckets: int | None = None) -> DataFrame:
    """Add the rows of ``rows`` that the bucketed ``table`` lacks, each once; returns the table.

    Rows are the same when all columns are, nulls included.  ``source`` is a
    never-null column that tells where a row came from: only held rows of the
    same sources are compared with the new ones, so the work grows with the
    batch.  A first call creates the table with ``buckets`` buckets by ``key``
    (default: the session's shuffle partition count).  A run repeated after a
    stop adds what is still missing.
    """
    exists = spark.catalog.tableExists(table)
    buckets = (table_buckets(spark, table) if exists else None) or buckets or int(
        spark.conf.get("spark.sql.shuffle.partitions"))
    unseen = rows.distinct()
    if exists:
        held = spark.table(table).join(rows.select(source).distinct(), source, "left_semi")
        held = held.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
        unseen = unseen.join(held, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns], "left_anti")
    elif "." in table:
        ensure_database(spark, table.split(".")[0])
    writer = unseen.repartition(buckets, key).write.mode("append").format("parquet").bucketBy(buckets, key).sortBy(key)
    if not exists:
        # A folder of its own, as a dropped table leaves its files behind.
        writer = writer.option("path", f"{table_location(spark, table)}/versions/{uuid.uuid4().hex}")
    writer.saveAsTable(table)
    return spark.table(table)


def replace_by_key(current: DataFrame, records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``current`` with all rows of every ``key`` found in ``records`` replaced by one record.

    Of several records with one key, the greatest ``order`` tuple counts; it
    replaces the rows whole, nulls included, and new keys are added.  Records
    without a key are dropped.  All other rows stay, repeated ones too.
    Merging the same records again changes nothing.
    """
    latest = latest_per_key(records, key, order).select(*current.columns)
    untouched = current.join(latest.select(key), key, "left_anti").select(*current.columns)
    return untouched.unionByName(latest)
