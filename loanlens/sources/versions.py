"""Catalog tables that change by switching to a finished new version.

Every version is a folder of its own.  The rows of the next version are
written completely before one catalog update points the table to them, so a
job that fails or is stopped leaves the table as it was, and a new version
may be computed from the current one.  Earlier versions stay on storage for
queries that still read them.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.catalog import drop_table, ensure_database, table_location

SOURCE_PROPERTY = "loanlens.source"


def publish(df: DataFrame, table: str, bucket_key: str | None = None, buckets: int | None = None) -> DataFrame:
    """Make the rows of ``df`` the new version of ``table``, creating it if missing; returns the table.

    ``df`` may read the current version.  A table keeps its columns, and its
    buckets if it has any.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    exists = spark.catalog.tableExists(table)
    # An existing table's next version gets a name of its own until its files are complete.
    written = f"{table}__next" if exists else table
    location = f"{table_location(spark, table)}/versions/{uuid.uuid4().hex}"
    if exists:
        drop_table(spark, written)
    writer = df.write.format("parquet").option("path", location)
    if bucket_key:
        writer = writer.bucketBy(buckets, bucket_key).sortBy(bucket_key)
    writer.saveAsTable(written)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        drop_table(spark, written)
        spark.catalog.refreshTable(table)
    return spark.table(table)


def source_of(spark: SparkSession, table: str) -> str | None:
    """Where the rows of ``table`` first came from, as noted by ``note_source``; None if it doesn't exist."""
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == SOURCE_PROPERTY:
            return row["value"]
    return None


def note_source(spark: SparkSession, table: str, source: str) -> None:
    value = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{value}')")
