"""Portfolio views: approvals, collections, cohorts, lags, costs, risk and sketches.

Each view that relates repayments to approved applications aggregates
repayments per loan first (a map-side partial aggregate that collapses the
busiest loan), then joins those per-loan rows to the per-loan application
rows.  Views that need finer grain pre-aggregate at that grain instead:
per (loan, value) for quantiles, per (loan, month) for roll rates and the
collection curve, and the first installments of each loan for early
defaults, trimmed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import exact_percentage, percentage, status_is, trimmed
from loanlens.operators.joins import approved_loans
from loanlens.operators.spread import gather_rows, parts_for

SUM_TYPE = "decimal(20,2)"


def approval_funnel(apps: DataFrame) -> DataFrame:
    """Applications per product split by decision, with the approval rate."""
    status = F.lower(trimmed("application_status"))
    approved = status == "approved"
    counts = apps.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(approved).alias("approved"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if(status == "pending").alias("pending"),
        F.count_if(status.isNull() | ~status.isin("approved", "rejected", "pending")).alias("other"),
        F.sum("loan_amount").cast(SUM_TYPE).alias("requested_amount"),
        F.coalesce(F.sum(F.when(approved, F.col("loan_amount"))), F.lit(0)).cast(SUM_TYPE).alias("approved_amount"),
    )
    return counts.select("product_type", "applications", "approved", "rejected", "pending", "other",
                         percentage("approved", "applications").alias("approval_rate"),
                         "requested_amount", "approved_amount")


def _approved_copies(apps: DataFrame, *cols: str) -> DataFrame:
    """Approved applications counted per (application_id, cols)."""
    return (approved_loans(apps).groupBy("application_id", *cols)
            .agg(F.count(F.lit(1)).alias("_copies")))


def collection_rate_by_product(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Money due versus money collected on approved loans, per product."""
    per_loan = repayments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_due").alias("_due"), F.sum("amount_paid").alias("_paid"))
    owners = _approved_copies(apps, "product_type")
    joined = per_loan.join(owners, per_loan["loan_id"] == owners["application_id"])
    per_product = joined.groupBy("product_type").agg(
        F.sum(F.col("_n") * F.col("_copies")).cast("bigint").alias("repayments"),
        F.sum(F.col("_due") * F.col("_copies")).cast(SUM_TYPE).alias("amount_due"),
        F.sum(F.col("_paid") * F.col("_copies")).cast(SUM_TYPE).alias("amount_paid"))
    return per_product.select("product_type", "repayments", "amount_due", "amount_paid",
                              exact_percentage("amount_paid", "amount_due").alias("collection_rate"))


def vintage_delinquency(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Serious delinquency (30+ days) by disbursement month of approved loans."""
    per_loan = repayments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("days_past_due") >= 30).alias("_late"),
        F.sum("amount_due").alias("_due"))
    owners = _approved_copies(apps.where(F.col("disbursement_date").isNotNull()), "disbursement_date")
    joined = per_loan.join(owners, per_loan["loan_id"] == owners["application_id"])
    per_vintage = joined.groupBy(F.date_format("disbursement_date", "yyyy-MM").alias("vintage")).agg(
        F.count_distinct("application_id").alias("loans"),
        F.sum(F.col("_n") * F.col("_copies")).cast("bigint").alias("repayments"),
        F.sum(F.col("_late") * F.col("_copies")).cast("bigint").alias("seriously_late"),
        F.sum(F.col("_due") * F.col("_copies")).cast(SUM_TYPE).alias("amount_due"))
    return per_vintage.select("vintage", "loans", "repayments", "seriously_late",
                              percentage("seriously_late", "repayments").alias("serious_rate"),
                              "amount_due")


def disbursement_lag_by_product(apps: DataFrame) -> DataFrame:
    """Days from application to approval and to disbursement, per product."""
    approved = apps.where(status_is("application_status", "approved"))
    to_approval = F.datediff("approval_date", "application_date")
    to_disbursement = F.datediff("disbursement_date", "application_date")
    return approved.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("approved"),
        F.count("disbursement_date").alias("with_disbursement"),
        F.avg(to_approval).alias("avg_days_to_approval"),
        F.avg(to_disbursement).alias("avg_days_to_disbursement"),
        F.max(to_disbursement).cast("int").alias("max_days_to_disbursement"))


def channel_product_costs(costs: DataFrame, apps: DataFrame) -> DataFrame:
    """Booked marketing cost per application against the grid's cost per lead."""
    booked = (apps.where(F.col("application_channel").isNotNull())
              .groupBy("application_channel", "product_type").agg(
                  F.count(F.lit(1)).alias("_n"),
                  F.sum("marketing_cost").alias("_cost"),
                  F.count("marketing_cost").alias("_cost_n")))
    grid = costs.select("channel", "product_type", "cost_per_lead")
    joined = grid.join(booked, (grid["channel"] == booked["application_channel"])
                       & (grid["product_type"] == booked["product_type"]), "left")
    avg_cost = F.try_divide(F.col("_cost"), F.col("_cost_n")).cast("double")
    return joined.select(
        grid["channel"], grid["product_type"], "cost_per_lead",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("applications"),
        F.coalesce(F.col("_cost"), F.lit(0)).cast(SUM_TYPE).alias("total_marketing_cost"),
        avg_cost.alias("avg_marketing_cost"),
        (avg_cost - F.col("cost_per_lead").cast("double")).alias("cost_gap"))


def approx_days_past_due_quantiles(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Median and 90th percentile of days past due per product on approved loans.

    Values are counted per (loan, days) and weighted by the loan's approved
    application rows, then summed per (product, days): a histogram with one
    row per distinct value.  A running weight over that histogram gives the
    smallest value whose cumulative weight reaches ``ceil(q * n)``, which is
    the exact quantile and so within any rank tolerance.  No step sees
    individual repayments after the first map-side aggregate.
    """
    per_value = (repayments.where(F.col("days_past_due").isNotNull())
                 .groupBy("loan_id", "days_past_due").agg(F.count(F.lit(1)).alias("_n")))
    owners = _approved_copies(apps, "product_type")
    histogram = (per_value.join(owners, per_value["loan_id"] == owners["application_id"])
                 .groupBy("product_type", "days_past_due")
                 .agg(F.sum(F.col("_n") * F.col("_copies")).alias("_w")))
    by_value = Window.partitionBy("product_type").orderBy("days_past_due")
    running = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (histogram.withColumn("_cum", F.sum("_w").over(running))
           .withColumn("_n_all", F.sum("_w").over(Window.partitionBy("product_type"))))

    def quantile(q: float):
        reached = F.col("_cum") >= F.ceil(F.col("_n_all") * F.lit(q))
        return F.min(F.when(reached, F.col("days_past_due"))).cast("double")

    return cum.groupBy("product_type").agg(
        F.max("_n_all").cast("bigint").alias("repayments"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"))


def approx_distinct_customers_by_channel(apps: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Applications and approximate distinct applicants per channel (HyperLogLog++)."""
    return apps.groupBy("application_channel").agg(
        F.count(F.lit(1)).alias("applications"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))


def delinquency_roll_rates(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Month-to-month movement between lateness buckets of approved loans, per product.

    A loan's state in a calendar month is the bucket of its most overdue
    repayment due that month (NULL days count as 0).  Each loan-month is
    paired with the same loan's next calendar month, when the loan has a
    repayment due then.  ``transitions`` counts such pairs per (product,
    from, to); ``roll_rate`` is their share of all pairs leaving ``from``.
    Loan-months are one row per key, so the self-join never multiplies the
    busiest loan's repayments.
    """
    from loanlens.functions.columns import delinquency_bucket

    month = F.months_between(F.trunc("repayment_date", "month"), F.lit("2000-01-01")).cast("int")
    states = (repayments.where(F.col("repayment_date").isNotNull())
              .groupBy("loan_id", month.alias("_month"))
              .agg(F.max(F.coalesce("days_past_due", F.lit(0))).alias("_days")))
    products = approved_loans(apps).select("application_id", "product_type").distinct()
    states = states.join(products, states["loan_id"] == products["application_id"]).select(
        "loan_id", "product_type", "_month", delinquency_bucket("_days").alias("_bucket"))
    nxt = states.select("loan_id", "product_type", (F.col("_month") - 1).alias("_month"),
                        F.col("_bucket").alias("to_bucket"))
    pairs = states.join(nxt, ["loan_id", "product_type", "_month"])
    counts = pairs.groupBy("product_type", F.col("_bucket").alias("from_bucket"), "to_bucket").agg(
        F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("product_type", "from_bucket"))
    return counts.select("product_type", "from_bucket", "to_bucket", "transitions",
                         percentage("transitions", leaving).alias("roll_rate"))


def channel_acquisition_cost(apps: DataFrame) -> DataFrame:
    """Marketing cost per approved loan and per approved dollar, per channel and product."""
    approved = status_is("application_status", "approved")
    per_cell = apps.groupBy("application_channel", "product_type").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(approved).alias("approved"),
        F.sum("marketing_cost").cast(SUM_TYPE).alias("marketing_cost"),
        F.coalesce(F.sum(F.when(approved, F.col("loan_amount"))), F.lit(0)).cast(SUM_TYPE).alias("approved_amount"))
    return per_cell.select(
        "application_channel", "product_type", "applications", "approved", "marketing_cost", "approved_amount",
        F.round(F.try_divide(F.col("marketing_cost"), F.when(F.col("approved") > 0, F.col("approved"))), 2)
        .cast("double").alias("cost_per_approval"),
        F.round(F.try_divide(F.col("approved_amount"), F.when(F.col("marketing_cost") != 0, F.col("marketing_cost"))), 2)
        .cast("double").alias("approved_per_marketing_dollar"))


def current_repayments(repayments: DataFrame) -> DataFrame:
    """One row per repayment: exact repeats count once, and of corrected ones the version furthest past due.

    Between versions equally late, the least amount paid wins, then the latest
    date, the greatest amount due and the greatest loan.  Rows without a
    ``repayment_id`` are told apart by their values.  Hardly any row repeats,
    so versions are gathered before they are compared: a scan would only fill
    its memory with rows that it can't reduce.
    """
    values = ["days_past_due", "amount_paid", "repayment_date", "amount_due", "loan_id", "payment_status"]
    unnamed = F.when(F.col("repayment_id").isNull(), F.xxhash64(*values))
    worst = F.struct("days_past_due", (-F.col("amount_paid")).alias("unpaid"), *values[1:])
    versions = repayments.select("repayment_id", unnamed.alias("_unnamed"), worst.alias("_version"))
    latest = (gather_rows(versions, parts_for(repayments), "repayment_id", "_unnamed")
              .groupBy("repayment_id", "_unnamed").agg(F.max("_version").alias("_row")))
    return latest.select("repayment_id", *[f"_row.{name}" for name in values])


def customer_lifetime_value(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """What each customer has repaid less the marketing spent on their applications, per acquisition channel.

    Repeated applications count once, and a repayment counts once per row
    even if several of its applications lead to it.
    """
    per_loan = current_repayments(repayments).groupBy(F.col("loan_id").alias("application_id")).agg(
        F.sum("amount_paid").alias("paid"))
    owners = apps.distinct().groupBy("customer_id", "application_channel", "application_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("marketing_cost").alias("cost"))
    value = owners.join(per_loan, "application_id", "left").groupBy("customer_id", "application_channel").agg(
        F.sum("rows").alias("applications"), F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_TYPE).alias("amount_paid"),
        F.sum("cost").cast(SUM_TYPE).alias("marketing_cost"))
    return value.withColumn("margin", (F.col("amount_paid") - F.col("marketing_cost")).cast(SUM_TYPE))


def outstanding_exposure(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per customer: amount due, paid and outstanding on approved loans, and the share 30+ days late.

    Repayments are summed per loan first.  Repeated rows of a repayment or
    application count once.
    """
    per_loan = current_repayments(repayments).groupBy("loan_id").agg(
        F.sum("amount_due").alias("_due"), F.sum("amount_paid").alias("_paid"),
        F.sum(F.when(F.col("days_past_due") >= 30, F.col("amount_due") - F.col("amount_paid"))).alias("_late"))
    owners = approved_loans(apps).select("application_id", "customer_id").distinct()
    joined = per_loan.join(owners, per_loan["loan_id"] == owners["application_id"])
    per_customer = joined.groupBy("customer_id").agg(
        F.count_distinct("application_id").alias("loans"),
        F.sum("_due").cast(SUM_TYPE).alias("amount_due"),
        F.sum("_paid").cast(SUM_TYPE).alias("amount_paid"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast(SUM_TYPE).alias("late_outstanding"))
    outstanding = (F.col("amount_due") - F.col("amount_paid")).cast(SUM_TYPE)
    return per_customer.select("customer_id", "loans", "amount_due", "amount_paid", outstanding.alias("outstanding"),
                               "late_outstanding",
                               exact_percentage("late_outstanding", outstanding).alias("late_share"))


def early_payment_default(apps: DataFrame, repayments: DataFrame, installments: int = 3) -> DataFrame:
    """Approved loans defaulting within their first installments, per vintage and channel.

    A loan is an early default when one of its ``installments`` earliest
    repayments (by due date, then id, status and days) has status ``defaulted`` (ignoring
    case and surrounding spaces).  The per-loan ranking is trimmed by a
    window group limit before the shuffle, so the busiest loan sends only a
    few rows.  One row per (vintage, channel) of approved, disbursed loans
    with repayments: ``loans``, ``early_defaults`` and ``early_default_rate``.
    """
    first = Window.partitionBy("loan_id").orderBy(
        F.col("repayment_date").asc_nulls_last(), F.col("repayment_id").asc_nulls_last(),
        F.col("payment_status").asc_nulls_last(), F.col("days_past_due").asc_nulls_last())
    early = (current_repayments(repayments).select("loan_id", "repayment_date", "repayment_id", "payment_status", "days_past_due")
             .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= installments)
             .groupBy("loan_id").agg(F.max(status_is("payment_status", "defaulted").cast("int")).alias("_epd")))
    loans = (approved_loans(apps).where(F.col("disbursement_date").isNotNull())
             .select("application_id", F.date_format("disbursement_date", "yyyy-MM").alias("vintage"),
                     "application_channel").distinct())
    joined = loans.join(early, loans["application_id"] == early["loan_id"])
    per_cell = joined.groupBy("vintage", "application_channel").agg(
        F.count_distinct("application_id").alias("loans"),
        F.count_distinct(F.when(F.col("_epd") == 1, F.col("application_id"))).alias("early_defaults"))
    return per_cell.select("vintage", "application_channel", "loans", "early_defaults",
                           percentage("early_defaults", "loans").alias("early_default_rate"))


def collection_curve(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Cumulative share of money collected by months since disbursement, per vintage.

    Repayments of approved, disbursed loans are placed by the calendar
    months between disbursement and due date, negative if due before it.
    Due and paid amounts are summed per loan and month first, then
    accumulated over months within each vintage.  Repeated rows of a
    repayment or application count once.
    """
    loans = (approved_loans(apps).where(F.col("disbursement_date").isNotNull())
             .select("application_id", "disbursement_date").distinct())
    per_loan_month = (current_repayments(repayments).where(F.col("repayment_date").isNotNull())
                      .groupBy("loan_id", F.trunc("repayment_date", "month").alias("_due_month"))
                      .agg(F.sum("amount_due").alias("_due"), F.sum("amount_paid").alias("_paid")))
    joined = per_loan_month.join(loans, per_loan_month["loan_id"] == loans["application_id"])
    months = F.months_between("_due_month", F.trunc("disbursement_date", "month")).cast("int")
    per_month = joined.groupBy(F.date_format("disbursement_date", "yyyy-MM").alias("vintage"),
                               months.alias("months_since_disbursement")).agg(
        F.sum("_due").alias("_due"),
        F.sum("_paid").alias("_paid"))
    running = Window.partitionBy("vintage").orderBy("months_since_disbursement").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum_due = F.sum("_due").over(running).cast(SUM_TYPE)
    cum_paid = F.sum("_paid").over(running).cast(SUM_TYPE)
    return (per_month.select("vintage", "months_since_disbursement", cum_due.alias("cumulative_due"),
                             cum_paid.alias("cumulative_paid"))
            .withColumn("collected_share", exact_percentage("cumulative_paid", "cumulative_due")))


def portfolio_at_risk(apps: DataFrame, repayments: DataFrame, days: int = 30) -> DataFrame:
    """Outstanding principal of approved loans, and the share at risk, per product.

    A loan's outstanding principal is its amount minus everything paid on it
    (never below zero); it is at risk when any repayment is ``days`` or more
    past due.  ``par_rate`` is the at-risk share of the outstanding
    principal, exact and rounded half up.  Repayments are reduced per loan
    first.  Repeated rows of a repayment or application count once.
    """
    per_loan = current_repayments(repayments).groupBy("loan_id").agg(
        F.sum("amount_paid").alias("_paid"),
        F.max(F.coalesce("days_past_due", F.lit(0))).alias("_worst"))
    loans = approved_loans(apps).select("application_id", "product_type", "loan_amount").distinct()
    joined = loans.join(per_loan, loans["application_id"] == per_loan["loan_id"], "left")
    outstanding = F.greatest(F.col("loan_amount") - F.coalesce(F.col("_paid"), F.lit(0)), F.lit(0))
    at_risk = F.coalesce(F.col("_worst"), F.lit(0)) >= days
    per_product = joined.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(at_risk).alias("loans_at_risk"),
        F.sum(outstanding).cast(SUM_TYPE).alias("outstanding"),
        F.coalesce(F.sum(F.when(at_risk, outstanding)), F.lit(0)).cast(SUM_TYPE).alias("outstanding_at_risk"))
    return per_product.select("product_type", "loans", "loans_at_risk", "outstanding", "outstanding_at_risk",
                              exact_percentage("outstanding_at_risk", "outstanding").alias("par_rate"))
