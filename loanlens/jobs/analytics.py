"""Scorecard, delinquency and portfolio jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import joins
from loanlens.plans import borrowers, credit_loss, delinquency, loan_history, portfolio, scorecard
from loanlens.sources import catalog, tables

SCORECARD_TABLE = "lending.customer_scorecard"
RATES_TABLE = "lending.delinquency_rates"


def _core(spark: SparkSession, tables_dir: str):
    return (tables.customers(spark, tables_dir), tables.applications(spark, tables_dir),
            tables.repayments(spark, tables_dir))


def _scorecard(spark: SparkSession, tables_dir: str, exact_status: bool = False) -> DataFrame:
    c, a, r = _core(spark, tables_dir)
    return scorecard.customer_scorecard(c, a, r, exact_status=exact_status)


# Scorecard family -----------------------------------------------------------

def customer_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the scorecard table and return it in report order."""
    catalog.write_table(_scorecard(spark, tables_dir), SCORECARD_TABLE)
    return scorecard.sort_scorecard(spark.table(SCORECARD_TABLE))


def customer_scorecard_exact_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard comparing statuses exactly with 'APPROVED' and 'LATE'."""
    return scorecard.sort_scorecard(_scorecard(spark, tables_dir, exact_status=True))


def customer_loan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, a, _ = _core(spark, tables_dir)
    return scorecard.customer_loan_summary(c, a)


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, a, _ = _core(spark, tables_dir)
    return scorecard.active_customers(scorecard.customer_loan_summary(c, a))


def repayment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return scorecard.repayment_metrics(a, r)


def customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.customer_segment(_scorecard(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.rating_distribution(_scorecard(spark, tables_dir))


def life_event_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.life_event_portfolio(_scorecard(spark, tables_dir))


def customers_with_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, a, _ = _core(spark, tables_dir)
    return joins.customers_with_applications(c, a)


def applications_with_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return joins.applications_with_repayments(a, r)


# Delinquency family ---------------------------------------------------------

def delinquency_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rates and overwrite the rates table; return it read back."""
    c, a, r = _core(spark, tables_dir)
    catalog.write_table(delinquency.delinquency_rates(c, a, r), RATES_TABLE)
    return spark.table(RATES_TABLE)


def delinquency_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.delinquency_by_channel(*_core(spark, tables_dir))


def top_delinquents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.top_delinquents(*_core(spark, tables_dir))


def delinquency_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Overwrite the delinquency results folder with the wide report; return it read back.

    ``output`` defaults to ``delinquency_results`` beside the tables that
    these jobs write, so any later run replaces the report.
    """
    path = output or catalog.table_location(spark, "lending.delinquency_results")
    catalog.write_parquet(delinquency.delinquency_report(*_core(spark, tables_dir)), path)
    return delinquency.sort_report(spark.read.parquet(path))


def bucket_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = delinquency.delinquency_rates(*_core(spark, tables_dir))
    return delinquency.bucket_lookup(rates, "Home Loan", "60-89 Days")


def delinquency_input_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.delinquency_input_counts(*_core(spark, tables_dir))


def repayment_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, a, r = _core(spark, tables_dir)
    return joins.repayment_facts(r, a, c)


def approved_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.approved_loans(tables.applications(spark, tables_dir))


def past_due_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.past_due(tables.repayments(spark, tables_dir))


def repayment_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.repayment_buckets(tables.repayments(spark, tables_dir))


# Portfolio views ------------------------------------------------------------

def approval_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.approval_funnel(tables.applications(spark, tables_dir))


def collection_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.collection_rate_by_product(a, r)


def vintage_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.vintage_delinquency(a, r)


def disbursement_lag_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.disbursement_lag_by_product(tables.applications(spark, tables_dir))


def channel_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.channel_product_costs(tables.marketing_costs(spark, tables_dir),
                                           tables.applications(spark, tables_dir))


def channel_product_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.channel_product_grid(tables.marketing_costs(spark, tables_dir))


def approx_days_past_due_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.approx_days_past_due_quantiles(a, r)


def approx_distinct_customers_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.approx_distinct_customers_by_channel(tables.applications(spark, tables_dir))


def delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.delinquency_roll_rates(a, r)


def channel_acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.channel_acquisition_cost(tables.applications(spark, tables_dir))


def outstanding_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.outstanding_exposure(a, r)


def early_payment_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.early_payment_default(a, r)


def collection_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.collection_curve(a, r)


def portfolio_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.portfolio_at_risk(a, r)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return portfolio.customer_lifetime_value(a, r)


# Single loans ---------------------------------------------------------------

def arrears_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return loan_history.arrears_episodes(a, r)


def schedule_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return loan_history.schedule_reconciliation(a, r)


def monthly_loan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return loan_history.monthly_loan_positions(a, r)


# Risk ------------------------------------------------------------------------

def expected_credit_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a, r = _core(spark, tables_dir)
    return credit_loss.expected_credit_loss(a, r)


def connected_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, a, _ = _core(spark, tables_dir)
    return borrowers.connected_borrowers(c, a)
