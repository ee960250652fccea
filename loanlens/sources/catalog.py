"""Catalog operations: databases, managed and external tables, migration.

Tables are written with an explicit location under the shared work folder
(or a caller-given path), so a job never depends on the working directory
of the driver and re-running it replaces the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.session import work_root

DEFAULT_DATABASE = "lending"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create the database if missing, located under the work folder (not the working directory)."""
    app = spark.sparkContext.applicationId
    location = f"{work_root(spark)}/warehouse/{app}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_location(spark: SparkSession, table: str) -> str:
    """Default location of a table written by these jobs.

    The same in every application, so a nightly run replaces the files of the
    one before it instead of leaving another copy behind.
    """
    return f"{work_root(spark)}/tables/{table.replace('.', '/')}"


def write_table(df: DataFrame, table: str, path: str | None = None, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Overwrite a catalog table with the rows of ``df``; returns its location.

    Creates the database if missing.  The table is stored at ``path`` (or
    the default location), so its files survive the session and can be
    registered elsewhere.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    location = path or table_location(spark, table)
    writer = df.write.mode("overwrite").format(fmt).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return location


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite a Parquet folder with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def create_empty_table(spark: SparkSession, table: str, schema: T.StructType,
                       path: str | None = None) -> None:
    """Drop ``table`` if it exists and recreate it empty with ``schema``.

    Creates the database if missing.  The table is managed by the catalog
    unless ``path`` is given.
    """
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    drop_table(spark, table)
    writer = spark.createDataFrame([], schema).write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def list_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per column of each table: table_name, column_name, position, data_type."""
    rows = []
    for table in tables:
        for pos, field in enumerate(spark.table(table).schema.fields, start=1):
            rows.append((table.split(".")[-1], field.name, pos, field.dataType.simpleString()))
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet",
                   recursive: bool = True) -> DataFrame:
    """Create or replace a catalog table over existing files at ``path``.

    ``recursive`` reads files in nested folders, as migrated tables keep
    their files one folder below the registered location.
    """
    drop_table(spark, table)
    options = {"recursiveFileLookup": "true"} if recursive else {}
    spark.catalog.createTable(table, path=path, source=fmt, **options)
    return spark.table(table)


def copy_typed_table(df: DataFrame, table: str, schema: T.StructType,
                     path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Recreate ``table`` with ``schema`` and insert every row of ``df`` by name.

    Values are cast to the wider target types; an unsafe cast fails the job
    rather than losing data.
    """
    spark = df.sparkSession
    create_empty_table(spark, table, schema, path)
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)
    return spark.table(table)
