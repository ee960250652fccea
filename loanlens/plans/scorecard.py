"""Customer scorecard: borrowing, repayment behaviour and a rating per customer.

The scorecard joins two aggregates on ``customer_id``:

* the loan summary (customers left-joined to their applications), and
* the repayment metrics (applications joined to their repayments).

Both sides are aggregated *before* the join so repayments never multiply
loan totals.  Applications are first reduced to one row per customer id and
repayments to one row per loan, so the busiest customer or loan collapses in
map-side partial aggregation instead of landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import customer_rating, exact_percentage, percentage, status_is

SUMMARY_KEYS = ["customer_id", "first_name", "last_name", "life_event"]
SUM_TYPE = "decimal(20,2)"


def _approved(exact_status: bool):
    if exact_status:
        return status_is("application_status", "APPROVED", exact=True)
    return status_is("application_status", "approved")


def _late(exact_status: bool):
    if exact_status:
        return status_is("payment_status", "LATE", exact=True)
    return status_is("payment_status", "late")


def customer_loan_summary(customers: DataFrame, apps: DataFrame, exact_status: bool = False) -> DataFrame:
    """One row per distinct customer row, including customers with no application.

    ``approved_applications`` ignores case and surrounding spaces unless
    ``exact_status``, which compares exactly with upper-case ``APPROVED``
    (and ``LATE`` for payments), for systems that store upper-case codes.  A repeated customer row joins its applications once
    per copy, so its counts and sums double.
    """
    per_customer = apps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_approved(exact_status)).alias("_approved"),
        F.sum("loan_amount").alias("_loan"),
        F.count("loan_amount").alias("_loan_n"),
        F.sum("marketing_cost").alias("_cost"),
    )
    joined = customers.select(*SUMMARY_KEYS).join(per_customer, "customer_id", "left")
    loan = F.sum("_loan")
    return joined.groupBy(*SUMMARY_KEYS).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_applications"),
        F.coalesce(F.sum("_approved"), F.lit(0)).cast("bigint").alias("approved_applications"),
        loan.cast(SUM_TYPE).alias("total_loan_amount"),
        F.sum("_cost").cast(SUM_TYPE).alias("total_marketing_cost"),
        F.try_divide(loan, F.sum("_loan_n")).cast("double").alias("avg_loan_amount"),
    )


def active_customers(summary: DataFrame) -> DataFrame:
    """Summary rows of customers with at least one application."""
    return summary.where(F.col("total_applications") > 0)


def distinct_repayments_per_customer(owners: DataFrame, repayments: DataFrame) -> DataFrame:
    """``(customer_id, total_repayments)``: distinct repayment ids over (application, repayment) pairs.

    Only ids are shuffled.  Spark removes repeats by customer and repayment id
    together before it counts, so a busy customer is spread over many tasks.
    """
    pairs = repayments.select("loan_id", "repayment_id").join(
        owners.select("application_id", "customer_id"), F.col("loan_id") == F.col("application_id"))
    return pairs.groupBy("customer_id").agg(F.count_distinct("repayment_id").alias("total_repayments"))


def repayment_metrics(apps: DataFrame, repayments: DataFrame, exact_status: bool = False) -> DataFrame:
    """Per application customer id with at least one repayment pair.

    Pairs are (application row, repayment row) with ``loan_id =
    application_id``, any application status.  Sums, the lateness mean and
    the late count are computed per loan first and then spread over the
    loan's application rows (each copy counts once).  The distinct
    repayment count comes from ``distinct_repayments_per_customer``.
    """
    owners = apps.groupBy("application_id", "customer_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_loan = repayments.groupBy("loan_id").agg(
        F.sum("amount_paid").alias("_paid"),
        F.sum("days_past_due").alias("_days"),
        F.count("days_past_due").alias("_days_n"),
        F.count_if(_late(exact_status)).alias("_late"),
    )
    sums = (per_loan.join(owners, per_loan["loan_id"] == owners["application_id"])
            .groupBy("customer_id").agg(
                F.sum(F.col("_paid") * F.col("_copies")).alias("_paid"),
                F.sum(F.col("_days") * F.col("_copies")).alias("_days"),
                F.sum(F.col("_days_n") * F.col("_copies")).alias("_days_n"),
                F.sum(F.col("_late") * F.col("_copies")).alias("_late")))
    ids = distinct_repayments_per_customer(owners, repayments)
    joined = sums.join(ids, sums["customer_id"].eqNullSafe(ids["customer_id"]), "left")
    return (joined
            .select(sums["customer_id"],
                    F.coalesce(F.col("total_repayments"), F.lit(0)).cast("bigint").alias("total_repayments"),
                    F.col("_paid").cast(SUM_TYPE).alias("total_amount_paid"),
                    F.try_divide(F.col("_days").cast("double"), F.col("_days_n")).alias("avg_days_past_due"),
                    F.col("_late").cast("bigint").alias("late_payments")))


def customer_scorecard(customers: DataFrame, apps: DataFrame, repayments: DataFrame,
                       exact_status: bool = False) -> DataFrame:
    """One row per customer row group that applied at least once.

    R1's nine columns, R2's four measures, ``marketing_cost_percentage``
    (cost over loan amount, exact decimal), ``late_payment_percentage``
    (late payments over distinct repayments, in double) and
    ``customer_rating`` from the mean days past due.  Customers without a
    repayment keep NULL measures and are rated ``Poor``.  Unordered; see
    ``sort_scorecard``.
    """
    summary = active_customers(customer_loan_summary(customers, apps, exact_status))
    metrics = repayment_metrics(apps, repayments, exact_status)
    joined = summary.join(metrics, "customer_id", "left")
    return joined.select(
        *SUMMARY_KEYS, "total_applications", "approved_applications", "total_loan_amount",
        "total_marketing_cost", "avg_loan_amount", "total_repayments", "total_amount_paid",
        "avg_days_past_due", "late_payments",
        exact_percentage("total_marketing_cost", "total_loan_amount").alias("marketing_cost_percentage"),
        percentage("late_payments", "total_repayments").alias("late_payment_percentage"),
        customer_rating("avg_days_past_due").alias("customer_rating"),
    )


def sort_scorecard(scorecard: DataFrame) -> DataFrame:
    """Total loan amount descending, mean lateness ascending with NULL first, then id."""
    return scorecard.orderBy(F.col("total_loan_amount").desc_nulls_last(),
                             F.col("avg_days_past_due").asc_nulls_first(),
                             F.col("customer_id").asc_nulls_first())


def customer_segment(scorecard: DataFrame, rating: str = "Good", life_event: str = "Retirement") -> DataFrame:
    """Scorecard rows with the given rating and life event (exact comparison)."""
    return scorecard.where((F.col("customer_rating") == rating) & (F.col("life_event") == life_event))


def rating_distribution(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows per rating with their total borrowing and share of all rows."""
    per_rating = scorecard.groupBy("customer_rating").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_loan_amount").cast("decimal(30,2)").alias("total_loan_amount"))
    # Four ratings at most: the grand total is a window over the tiny aggregate.
    total = F.sum("customers").over(_whole())
    return per_rating.select("customer_rating", "customers", "total_loan_amount",
                             percentage("customers", total).alias("share_percentage"))


def life_event_portfolio(scorecard: DataFrame) -> DataFrame:
    """Borrowing and repayment quality of scored customers per life event."""
    poor = F.count_if(F.col("customer_rating") == "Poor")
    return scorecard.groupBy("life_event").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_loan_amount").cast("decimal(30,2)").alias("total_loan_amount"),
        F.avg("avg_days_past_due").alias("avg_days_past_due"),
        poor.alias("poor_customers"),
        percentage(poor, F.count(F.lit(1))).alias("poor_share"),
    )


def _whole():
    return Window.partitionBy()
