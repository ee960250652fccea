"""Jobs over the newer system's quoted CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.merge import replace_by_key
from loanlens.schemas import LOAN_APPLICATIONS
from loanlens.session import work_root
from loanlens.sources import catalog, quoted_csv, tables, versions

APPLICATIONS_TABLE = "lending.loan_applications"
MERGED_TABLE = "lending.merged_applications"


def load_application_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the typed applications table with the records of every export file."""
    files = tables.application_export_files(spark, tables_dir)
    catalog.write_table(quoted_csv.parse_export_files(files), APPLICATIONS_TABLE)
    return spark.table(APPLICATIONS_TABLE)


def export_applications_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the folder of exported applications with quoted CSV files and read them back."""
    apps = tables.applications(spark, tables_dir)
    path = f"{work_root(spark)}/loanlens/exports/loan_applications"
    quoted_csv.export_csv(apps, path)
    return quoted_csv.read_csv(spark, path, LOAN_APPLICATIONS)


def merge_export_files(files: DataFrame, table: str) -> DataFrame:
    """Update and insert the applications of export files in ``table``; return the table.

    The record in the latest exported file wins, then the greatest file name,
    then the last record in the file.  A malformed file fails the merge and
    leaves the table as it was.
    """
    order = ["exported_at", "file_name", "record_number"]
    records = quoted_csv.parse_records(quoted_csv.file_records(files, keep=["exported_at"]), keep=order)
    current = files.sparkSession.table(table)
    return versions.publish(replace_by_key(current, records, "application_id", order), table)


def merge_application_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the applications table up to date with all export files; return its rows.

    The table starts out with the given applications and lasts from call to
    call.  A table filled from another folder is replaced.
    """
    if versions.source_of(spark, MERGED_TABLE) != tables_dir:
        catalog.drop_table(spark, MERGED_TABLE)
        versions.publish(tables.applications(spark, tables_dir), MERGED_TABLE)
        versions.note_source(spark, MERGED_TABLE, tables_dir)
    return merge_export_files(tables.application_export_files(spark, tables_dir), MERGED_TABLE)
