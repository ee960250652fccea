"""Application form jobs: details, documents, document store and text helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import joins
from loanlens.plans import documents
from loanlens.session import new_work_path
from loanlens.sources import catalog, tables

UNREAD_FORMS = "lending.unread_application_forms"


def _apps_customers(spark: SparkSession, tables_dir: str):
    return tables.applications(spark, tables_dir), tables.customers(spark, tables_dir)


def application_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.application_details(*_apps_customers(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Render the forms once into the work folder, then build the store from them."""
    rendered = new_work_path(spark, "application_forms")
    documents.application_documents(*_apps_customers(spark, tables_dir)).write.parquet(rendered)
    docs = spark.read.parquet(rendered)
    path = documents.store_documents(docs, new_work_path(spark, "application_documents"))
    return docs, path


def application_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every form, store one document per name, return the forms."""
    docs, _ = _store(spark, tables_dir)
    return docs


def scan_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the forms in a new location, then list what was stored."""
    _, path = _store(spark, tables_dir)
    return documents.scan_documents(spark.read.parquet(path))


def extract_application_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the forms, then read their fields back; other documents go to a table of their own."""
    docs, _ = _store(spark, tables_dir)
    catalog.write_table(docs.where(~documents.follows_form()).select("name", "body"), UNREAD_FORMS)
    return documents.read_forms(docs.select("name", "body"))


def wrap_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.wrap_descriptions(tables.applications(spark, tables_dir))


def fill_missing_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.fill_missing_descriptions(tables.applications(spark, tables_dir))


def format_requested_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.format_requested_amount(tables.applications(spark, tables_dir))
