"""Delinquency report: share of repayments per product and lateness bucket.

Facts are repayments of loans whose status is exactly ``Approved``, joined to
the application and then to the customer; repeated rows multiply.  Counting
facts never needs the fact rows themselves: repayments are first counted per
(loan, bucket), a map-side partial aggregate that collapses even the
busiest loan, and those few rows are weighted by the number of matching
(application, customer) pairs.  Only the top-k ranking touches individual
repayments, and it is trimmed per loan before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import delinquency_bucket, full_name, percentage
from loanlens.operators.joins import approved_loan_owners

CELL = ["product_type", "delinquency_bucket"]


def repayment_buckets(repayments: DataFrame) -> DataFrame:
    """Every repayment row labelled with its lateness bucket."""
    return repayments.select("repayment_id", "loan_id", "days_past_due",
                             delinquency_bucket("days_past_due").alias("delinquency_bucket"))


def owner_weights(apps: DataFrame, customers: DataFrame, group: str) -> DataFrame:
    """Per approved loan and ``group`` value, the number of fact copies it yields.

    A loan joins each approved application row with its id and each
    customer row of that application's customer, so every repayment of it
    becomes ``copies`` facts in that group.
    """
    owners = approved_loan_owners(apps, customers)
    return owners.groupBy("application_id", group).agg(F.count(F.lit(1)).alias("_copies"))


def bucket_counts(repayments: DataFrame, apps: DataFrame | None, customers: DataFrame | None,
                  group: str = "product_type", weights: DataFrame | None = None) -> DataFrame:
    """Number of facts per (group, bucket), computed from per-loan counts.

    ``weights`` may be given precomputed (``owner_weights``), as a stream
    does to avoid re-joining the static tables on every micro-batch.
    """
    per_loan = (repayments.select("loan_id", delinquency_bucket("days_past_due").alias("delinquency_bucket"))
                .groupBy("loan_id", "delinquency_bucket").agg(F.count(F.lit(1)).alias("_n")))
    if weights is None:
        weights = owner_weights(apps, customers, group)
    joined = per_loan.join(weights, per_loan["loan_id"] == weights["application_id"])
    return joined.groupBy(group, "delinquency_bucket").agg(
        F.sum(F.col("_n") * F.col("_copies")).cast("bigint").alias("count"))


def share_of_group(counts: DataFrame, group: str, count_col: str = "count",
                   total_col: str = "total_payments", rate_col: str = "delinquency_rate") -> DataFrame:
    """Each part's percentage of its group's total, rounded to two decimals.

    The group total is a window sum over the already aggregated counts (one
    row per cell), so no second pass over the facts is needed.  A NULL group
    forms its own group.
    """
    total = F.sum(count_col).over(Window.partitionBy(group))
    return (counts.withColumn(total_col, total.cast("bigint"))
            .withColumn(rate_col, percentage(count_col, total_col)))


def delinquency_rates(customers: DataFrame, apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per observed (product, bucket) with count, product total and rate."""
    counts = bucket_counts(repayments, apps, customers, "product_type")
    return share_of_group(counts, "product_type").select(
        "product_type", "delinquency_bucket", "count", "total_payments", "delinquency_rate")


def delinquency_by_channel(customers: DataFrame, apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """As ``delinquency_rates`` with the acquisition channel in place of the product."""
    counts = bucket_counts(repayments, apps, customers, "application_channel")
    return share_of_group(counts, "application_channel").select(
        "application_channel", "delinquency_bucket", "count", "total_payments", "delinquency_rate")


def bucket_lookup(rates: DataFrame, product_type: str, bucket: str) -> DataFrame:
    """The report cell for one product and bucket (exact comparison)."""
    return rates.where((F.col("product_type") == F.lit(product_type))
                       & (F.col("delinquency_bucket") == F.lit(bucket)))


def top_delinquents(customers: DataFrame, apps: DataFrame, repayments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most overdue facts per (product, bucket) with the customer's name.

    Ranks facts with ``days_past_due > 0`` by days descending, then
    ``customer_id``, then ``repayment_id``; repeated facts take separate
    ranks.  Copies of a customer id with different names are ordered by
    name, so the result is deterministic.  Within one loan, facts of one owner are ordered by (days,
    repayment id), so only a loan's ``k`` most overdue repayments per bucket
    can reach the cell's top ``k``.  That per-loan trim runs as a window
    group limit before the shuffle, so the candidates are tiny.
    """
    late = (repayments.where(F.col("days_past_due") > 0)
            .select("repayment_id", "loan_id", "days_past_due",
                    delinquency_bucket("days_past_due").alias("delinquency_bucket")))
    per_loan = Window.partitionBy("loan_id", "delinquency_bucket").orderBy(
        F.col("days_past_due").desc(), F.col("repayment_id").asc_nulls_first())
    candidates = (late.withColumn("_loan_rank", F.row_number().over(per_loan))
                  .where(F.col("_loan_rank") <= k).drop("_loan_rank"))
    owners = approved_loan_owners(apps, customers).select(
        "application_id", "product_type", "first_name", "last_name", "customer_id")
    facts = candidates.join(owners, candidates["loan_id"] == owners["application_id"])
    per_cell = Window.partitionBy(*CELL).orderBy(
        F.col("days_past_due").desc(), F.col("customer_id").asc_nulls_first(),
        F.col("repayment_id").asc_nulls_first(), F.col("first_name").asc_nulls_first(),
        F.col("last_name").asc_nulls_first())
    ranked = facts.withColumn("rank", F.row_number().over(per_cell)).where(F.col("rank") <= k)
    return ranked.select(*CELL, "days_past_due", "first_name", "last_name", "customer_id", "rank",
                         full_name("first_name", "last_name").alias("customer_name"))


def pivot_top_n(ranked: DataFrame, keys: list[str], k: int = 3) -> DataFrame:
    """Widen ranked rows into ``customer_<i>_name``, ``_id`` and ``_days_past_due``.

    Always ``3 * k`` columns in rank order, whatever the data holds.
    """
    aggs = []
    for i in range(1, k + 1):
        hit = F.col("rank") == i
        aggs += [F.max(F.when(hit, F.col("customer_name"))).alias(f"customer_{i}_name"),
                 F.max(F.when(hit, F.col("customer_id"))).alias(f"customer_{i}_id"),
                 F.max(F.when(hit, F.col("days_past_due"))).cast("bigint").alias(f"customer_{i}_days_past_due")]
    return ranked.groupBy(*keys).agg(*aggs)


def delinquency_report(customers: DataFrame, apps: DataFrame, repayments: DataFrame, k: int = 3) -> DataFrame:
    """Rates widened with the top ``k`` facts of each cell; ``Current`` gets none."""
    rates = delinquency_rates(customers, apps, repayments).select(*CELL, "delinquency_rate")
    top = pivot_top_n(top_delinquents(customers, apps, repayments, k)
                      .where(F.col("delinquency_bucket") != "Current"), CELL, k)
    wide_cols = [f"customer_{i}_{part}" for i in range(1, k + 1) for part in ("name", "id", "days_past_due")]
    joined = rates.join(top, [rates[c].eqNullSafe(top[c]) for c in CELL], "left")
    return joined.select(*[rates[c] for c in CELL], "delinquency_rate", *[top[c] for c in wide_cols])


def sort_report(report: DataFrame) -> DataFrame:
    """Ascending by product and bucket label (text order puts ``Current`` last)."""
    return report.orderBy(F.col("product_type").asc_nulls_first(), F.col("delinquency_bucket").asc_nulls_first())


def delinquency_input_counts(customers: DataFrame, apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Row counts of the three inputs and of the joined facts, one row each."""
    facts = bucket_counts(repayments, apps, customers, "product_type").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"))
    frames = [
        customers.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("customers").alias("frame"), "row_count"),
        apps.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("loan_applications").alias("frame"), "row_count"),
        repayments.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("loan_repayments").alias("frame"), "row_count"),
        facts.select(F.lit("joined").alias("frame"), "row_count"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
