"""The loan portfolio of both systems in one catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.exports import merge_application_exports
from loanlens.jobs.legacy import conform_legacy_applications, merge_legacy_repayments
from loanlens.plans import consolidation
from loanlens.plans.portfolio import current_repayments
from loanlens.sources import tables, versions

PORTFOLIO_TABLE = "lending.consolidated_portfolio"


def consolidated_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring both systems up to date, then replace the consolidated table; return it."""
    systems = {
        "current": (merge_application_exports(spark, tables_dir), current_repayments(tables.repayments(spark, tables_dir))),
        "legacy": (conform_legacy_applications(spark, tables_dir), merge_legacy_repayments(spark, tables_dir)),
    }
    return versions.publish(consolidation.consolidated_portfolio(systems), PORTFOLIO_TABLE)
