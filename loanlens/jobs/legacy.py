"""Legacy load jobs: bind export lines into the legacy tables and quarantine the rest.

Tables live in the ``lending_legacy`` database.  Each load overwrites its
table and its quarantine table, so running a load twice gives the same
tables, never doubled ones.  No staging table is created.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.merge import append_unseen, upsert_latest
from loanlens.sources import catalog, legacy_lines, tables, versions

DATABASE = "lending_legacy"
LEGACY_NAMES = ["customers", "loan_applications", "loan_repayments"]
CURRENT_REPAYMENTS = f"{DATABASE}.current_repayments"
REPAYMENT_LOG = f"{DATABASE}.repayment_log"
UNREAD_LOG_LINES = f"{DATABASE}.repayment_log_quarantine"


def _load(spark: SparkSession, lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Write one legacy table and its quarantine; return both read back."""
    split = legacy_lines.table_lines(legacy_lines.first_deliveries(lines), table)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        catalog.write_table(legacy_lines.bind(split, table), f"{DATABASE}.{table}")
        catalog.write_table(legacy_lines.quarantine(split, table), f"{DATABASE}.{table}_quarantine")
    finally:
        split.unpersist()
    return spark.table(f"{DATABASE}.{table}"), spark.table(f"{DATABASE}.{table}_quarantine")


def load_legacy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables.legacy_export_lines(spark, tables_dir), "customers")[0]


def load_legacy_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables.legacy_export_lines(spark, tables_dir), "loan_applications")[0]


def load_legacy_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables.legacy_export_lines(spark, tables_dir), "loan_repayments")[0]


def legacy_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line that cannot be bound to its table's columns, with the reason."""
    lines = legacy_lines.first_deliveries(tables.legacy_export_lines(spark, tables_dir))
    out = None
    for table in LEGACY_NAMES:
        q = legacy_lines.quarantine(legacy_lines.table_lines(lines, table), table)
        out = q if out is None else out.unionByName(q)
    return out


def legacy_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly legacy load: database, three tables, quarantines and counts."""
    catalog.ensure_database(spark, DATABASE)
    lines = tables.legacy_export_lines(spark, tables_dir)
    counts = []
    for table in LEGACY_NAMES:
        loaded, quarantined = _load(spark, lines, table)
        files = lines.where(F.col("file_name").startswith(legacy_lines.PREFIXES[table])).agg(
            F.count_distinct("file_name").alias("files"))
        counts.append(files.select(
            F.lit(table).alias("table_name"),
            F.lit(loaded.count()).cast("bigint").alias("loaded_rows"),
            F.lit(quarantined.count()).cast("bigint").alias("quarantined_lines"),
            F.col("files").cast("bigint")))
    spark.sql(f"SHOW TABLES IN {DATABASE}").collect()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def conform_legacy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.legacy_export_lines(spark, tables_dir)
    return legacy_lines.conform_customers(legacy_lines.load_table(lines, "customers"))


def conform_legacy_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.legacy_export_lines(spark, tables_dir)
    return legacy_lines.conform_applications(legacy_lines.load_table(lines, "loan_applications"))


def late_legacy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_lines.late_records(tables.legacy_export_lines(spark, tables_dir))


def merge_batch(spark: SparkSession, records: DataFrame, table: str = CURRENT_REPAYMENTS) -> DataFrame:
    """Upsert one batch of repayment records into the bucketed current table.

    The latest arrival wins (then file name, then line number).  Only the
    batch is shuffled; the table's buckets line up with it.
    """
    catalog.ensure_database(spark, table.split(".")[0])
    return upsert_latest(spark, table, records.select(*legacy_lines.MERGE_COLUMNS), "repayment_id",
                         ["arrived_at", "file_name", "line_number"])


def merge_legacy_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every legacy repayment record into the current table; return its rows.

    The table lasts from call to call, and each merge switches it to a
    finished new version.  A table filled from another folder is replaced.
    """
    lines = tables.legacy_export_lines(spark, tables_dir)
    if versions.source_of(spark, CURRENT_REPAYMENTS) != tables_dir:
        catalog.drop_table(spark, CURRENT_REPAYMENTS)
    merged = merge_batch(spark, legacy_lines.repayment_records(lines))
    versions.note_source(spark, CURRENT_REPAYMENTS, tables_dir)
    data_cols = [c for c in merged.columns if c not in ("arrived_at", "file_name", "line_number")]
    return merged.select(*data_cols)


def log_repayment_lines(spark: SparkSession, lines: DataFrame, log: str = REPAYMENT_LOG,
                        unread: str = UNREAD_LOG_LINES) -> DataFrame:
    """Add the repayment records of ``lines`` to the lasting log; return every version that it holds.

    The log keeps all records, so batches may come late, twice or in any
    order.  Lines with a wrong field count go to the table ``unread``.
    """
    set_aside = legacy_lines.quarantine(legacy_lines.table_lines(lines, "loan_repayments"), "loan_repayments")
    append_unseen(spark, unread, set_aside, key="file_name", source="file_name")
    records = legacy_lines.repayment_records(lines).select(*legacy_lines.MERGE_COLUMNS).where("repayment_id IS NOT NULL")
    return legacy_lines.record_versions(append_unseen(spark, log, records, key="repayment_id", source="file_name"))


def legacy_repayment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the older system's repayment records, with the period in which it was current.

    The log lasts from call to call and takes in only new lines.  A log filled
    from another folder is begun anew.
    """
    if versions.source_of(spark, REPAYMENT_LOG) != tables_dir:
        for table in (REPAYMENT_LOG, UNREAD_LOG_LINES):
            catalog.drop_table(spark, table)
    history = log_repayment_lines(spark, tables.legacy_export_lines(spark, tables_dir))
    versions.note_source(spark, REPAYMENT_LOG, tables_dir)
    return history


def ingest_legacy_files(spark: SparkSession, path: str, database: str = DATABASE) -> DataFrame:
    """Load raw legacy export files from ``path`` into the three legacy tables.

    Same rules as the load from the export-lines table; returns the counts
    per table like ``legacy_load_job``.
    """
    from loanlens.sources.delimited import read_export_files

    lines = read_export_files(spark, path)
    catalog.ensure_database(spark, database)
    out = None
    for table in LEGACY_NAMES:
        split = legacy_lines.table_lines(legacy_lines.first_deliveries(lines), table)
        catalog.write_table(legacy_lines.bind(split, table), f"{database}.{table}")
        catalog.write_table(legacy_lines.quarantine(split, table), f"{database}.{table}_quarantine")
        row = spark.createDataFrame(
            [(table, spark.table(f"{database}.{table}").count(),
              spark.table(f"{database}.{table}_quarantine").count())],
            "table_name string, loaded_rows bigint, quarantined_lines bigint")
        out = row if out is None else out.unionByName(row)
    return out
