"""Joins of the lending tables.

One loan (a revolving business line) may hold a large share of all
repayments, and one broker many applications.  These are inner joins without
a later step on the same key, so adaptive execution splits the oversized
shuffle partitions of such keys, whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import status_is


def customers_with_applications(customers: DataFrame, apps: DataFrame) -> DataFrame:
    """Each customer row with each of its applications, keeping customers who have none.

    Customers without applications are added to an inner join, because only
    that lets Spark split the applications of a busy customer.
    """
    c = customers.select("customer_id", "first_name", "last_name", "life_event")
    a = apps.select(F.col("customer_id").alias("_applicant"), "application_id",
                    "application_status", "loan_amount", "marketing_cost")
    applicants = a.select("_applicant").distinct()
    having = c.join(a, F.col("customer_id") == F.col("_applicant")).drop("_applicant")
    without = c.join(applicants, F.col("customer_id") == F.col("_applicant"), "left_anti")
    return having.unionByName(without, allowMissingColumns=True)


def applications_with_repayments(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each application row paired with each of its repayment rows, any status."""
    a = apps.select("application_id", "customer_id", "application_status")
    r = repayments.select("repayment_id", "loan_id", "amount_paid", "payment_status", "days_past_due")
    return (r.join(a, F.col("loan_id") == F.col("application_id"))
            .select("customer_id", "application_id", "application_status", "repayment_id",
                    "amount_paid", "payment_status", "days_past_due"))


def approved_loans(apps: DataFrame) -> DataFrame:
    """Applications whose status is exactly ``Approved`` (case and spaces matter)."""
    return apps.where(status_is("application_status", "Approved", exact=True))


def past_due(repayments: DataFrame) -> DataFrame:
    """Repayments with ``days_past_due > 0``; NULL, zero and negative drop out."""
    return repayments.where(F.col("days_past_due") > 0)


def approved_loan_owners(apps: DataFrame, customers: DataFrame) -> DataFrame:
    """Approved applications joined to their customers: one row per pair.

    Columns ``application_id``, ``product_type``, ``application_channel``,
    ``first_name``, ``last_name``, ``customer_id``.  This is the small side
    of the repayment facts; building it first keeps the large repayment
    table to a single join.
    """
    a = approved_loans(apps).select("application_id", F.col("customer_id").alias("_cust"),
                                    "product_type", "application_channel")
    c = customers.select("customer_id", "first_name", "last_name")
    return (a.join(c, F.col("_cust") == F.col("customer_id"))
            .select("application_id", "product_type", "application_channel", "first_name",
                    "last_name", "customer_id"))


def repayment_facts(repayments: DataFrame, apps: DataFrame, customers: DataFrame) -> DataFrame:
    """Repayments of approved loans with product, customer name and customer id.

    Inner joins, so repeated rows multiply and orphans drop out.  The
    application side is joined to customers first; repayments then take a
    single join on ``loan_id``.
    """
    owners = approved_loan_owners(apps, customers)
    r_cols = repayments.columns
    facts = repayments.join(owners, F.col("loan_id") == F.col("application_id"))
    return facts.select(*r_cols, "product_type", "first_name", "last_name", "customer_id")


def application_details(apps: DataFrame, customers: DataFrame) -> DataFrame:
    """Each application with the applicant's name, email and phone (inner join)."""
    c = customers.select(F.col("customer_id").alias("_cust"), "first_name", "last_name", "email", "phone_number")
    return (apps.join(c, F.col("customer_id") == F.col("_cust"))
            .select("application_id", "customer_id", "first_name", "last_name", "email", "phone_number",
                    "application_date", "product_type", "sub_product", "loan_amount", "description",
                    "application_status", "approval_date", "disbursement_date", "application_channel",
                    "marketing_cost"))


def channel_product_grid(costs: DataFrame) -> DataFrame:
    """Every pairing of a distinct channel with a distinct product of the cost grid.

    Both sides are distinct values of a dimension table (a handful of rows),
    so the Cartesian product is bounded by the dimension sizes.
    """
    channels = costs.select("channel").distinct()
    products = costs.select("product_type").distinct()
    return channels.crossJoin(products)
