"""Scans of the lending tables.

A table folder holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
Scans are lazy; Catalyst pushes filters and column pruning into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one lending table from a table folder.

    Typed tables are projected onto their canonical layout, so a file with
    extra or reordered columns still binds by name.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    layout = schemas.TYPED_TABLES.get(name)
    if layout is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in layout.fields])


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_repayments")


def marketing_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marketing_costs")


def legacy_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_export_lines")


def application_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "application_export_files")


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet dataset: a folder of files, or a single file.

    New files added to a folder are picked up by later micro-batches.  A
    single-file table is streamed through its parent folder with a name
    filter, since a file source needs a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")
