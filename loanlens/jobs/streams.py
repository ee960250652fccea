"""Streaming jobs over a table folder: each reads what has arrived since its last call, then stops.

Progress lasts in a folder per job and input under the shared work folder, so
a job that was stopped, or is called again when new files have arrived,
carries on where it was.  The catalog tables show the input of the last call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import schemas
from loanlens.sources import catalog, tables
from loanlens.streaming import delinquency, legacy
from loanlens.streaming.runner import state_folder

RATES_TABLE = "lending.delinquency_rates_streaming"
MONTHLY_TABLE = "lending_legacy.monthly_collections"
REPAYMENTS_TABLE = "lending_legacy.loan_repayments_streaming"
APPLICATIONS_TABLE = "lending.loan_applications_streaming"


def _input(spark: SparkSession, tables_dir: str, name: str, job: str) -> tuple[DataFrame, str]:
    """The stream of a table's files, and the lasting state folder of ``job`` over them."""
    path = tables.table_path(tables_dir, name)
    schema = {"loan_repayments": schemas.LOAN_REPAYMENTS, "legacy_export_lines": schemas.LEGACY_EXPORT_LINES,
              "application_export_files": schemas.APPLICATION_EXPORT_FILES}[name]
    return tables.stream_parquet(spark, path, schema), state_folder(spark, job, path)


def streaming_delinquency_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, state = _input(spark, tables_dir, "loan_repayments", "delinquency_rates")
    catalog.ensure_database(spark, "lending")
    return delinquency.run_delinquency_rates(
        spark, stream, tables.customers(spark, tables_dir), tables.applications(spark, tables_dir), RATES_TABLE, state)


def streaming_monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, state = _input(spark, tables_dir, "legacy_export_lines", "monthly_collections")
    catalog.ensure_database(spark, "lending_legacy")
    return legacy.run_monthly_collections(spark, stream, MONTHLY_TABLE, state)


def incremental_repayment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, state = _input(spark, tables_dir, "legacy_export_lines", "repayment_load")
    return legacy.run_repayment_load(spark, stream, REPAYMENTS_TABLE, state)


def incremental_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, state = _input(spark, tables_dir, "application_export_files", "export_load")
    return legacy.run_export_load(spark, stream, APPLICATIONS_TABLE, state)
