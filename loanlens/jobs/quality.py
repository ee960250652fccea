"""Data-quality and profiling jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import schemas
from loanlens.jobs.analytics import SCORECARD_TABLE, customer_scorecard
from loanlens.operators import profile, quality
from loanlens.sources import tables


def check_application_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    costs = tables.marketing_costs(spark, tables_dir)
    apps = quality.with_domain_check(tables.applications(spark, tables_dir), "product_type", costs, "product_type")
    apps = quality.with_domain_check(apps, "application_channel", costs, "channel")
    return quality.check_rules(apps, quality.application_rules())


def check_repayment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rules(tables.repayments(spark, tables_dir), quality.repayment_rules())


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = [("customers", "customer_id"), ("loan_applications", "application_id"),
             ("loan_repayments", "repayment_id"), ("marketing_costs", "cost_id")]
    out = None
    for name, key in keyed:
        found = quality.check_primary_key(tables.read_table(spark, tables_dir, name), key, name)
        out = found if out is None else out.unionByName(found)
    return out


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, a, r = (tables.customers(spark, tables_dir), tables.applications(spark, tables_dir),
               tables.repayments(spark, tables_dir))
    return (quality.check_foreign_key(a, "application_id", "customer_id", c, "customer_id",
                                      "applications_customers")
            .unionByName(quality.check_foreign_key(r, "repayment_id", "loan_id", a, "application_id",
                                                   "repayments_applications")))


def repeated_repayment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_ids(tables.repayments(spark, tables_dir), "repayment_id",
                                "days_past_due", "amount_paid")


def status_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (quality.status_variants(tables.applications(spark, tables_dir), "application_status",
                                    schemas.APPLICATION_STATUSES)
            .unionByName(quality.status_variants(tables.repayments(spark, tables_dir), "payment_status",
                                                 schemas.PAYMENT_STATUSES)))


def distinct_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_rows(tables.repayments(spark, tables_dir))


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_domains(tables.marketing_costs(spark, tables_dir))


def profile_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the materialized scorecard table column by column."""
    customer_scorecard(spark, tables_dir)
    return profile.profile_table(spark.table(SCORECARD_TABLE))


def profile_repayments_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_table(tables.repayments(spark, tables_dir), approximate=True)
