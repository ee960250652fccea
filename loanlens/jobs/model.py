"""Default-risk scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import risk_model
from loanlens.sources import tables


def default_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the default model on the given tables and score every approved loan."""
    return risk_model.default_risk_scores(tables.customers(spark, tables_dir), tables.applications(spark, tables_dir),
                                          tables.repayments(spark, tables_dir))
