"""Expected loss on what approved loans still owe, from how loans move between lateness buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import delinquency_bucket
from loanlens.operators.joins import approved_loans
from loanlens.plans.portfolio import SUM_TYPE, current_repayments

#: From on time to default; loans in the last bucket count as defaulted.
BUCKETS = ["Current", "1-29 Days", "30-59 Days", "60-89 Days", "90+ Days"]
AS_OF = dt.date(2025, 12, 31)
#: Months ahead for which the chance of default is worked out.
HORIZON = 12


def expected_credit_loss(apps: DataFrame, repayments: DataFrame, as_of: dt.date = AS_OF,
                         horizon: int = HORIZON) -> DataFrame:
    """Loans, exposure, chance of default and expected loss per product and lateness bucket on ``as_of``.

    A loan's state in a month is the bucket of its most overdue repayment
    dated in that month; a move leads to the state of the next calendar month.
    The exposure is all that a loan's repayments ask for, less what was paid
    until ``as_of``.  Loans that owe nothing are left out.  Repeated rows
    change nothing.
    """
    known = F.col("repayment_date") <= F.lit(as_of)
    month = F.year("repayment_date") * 12 + F.month("repayment_date")
    months = current_repayments(repayments).groupBy("loan_id", month.alias("month")).agg(
        F.max(F.when(known, F.coalesce("days_past_due", F.lit(0)))).alias("days"),
        (F.coalesce(F.sum("amount_due"), F.lit(0))
         - F.coalesce(F.sum(F.when(known, F.col("amount_paid"))), F.lit(0))).alias("owed"))
    products = approved_loans(apps).select(F.col("application_id").alias("loan_id"), "product_type").distinct()
    months = months.join(products, "loan_id").withColumn(
        "bucket", F.when(F.col("days").isNotNull(), delinquency_bucket("days")))

    loans = months.groupBy("loan_id", "product_type").agg(
        F.sum("owed").alias("exposure"), F.max_by("bucket", F.when(F.col("bucket").isNotNull(), F.col("month"))).alias("bucket"))
    cells = loans.where("exposure > 0").groupBy(
        "product_type", F.coalesce("bucket", F.lit(BUCKETS[0])).alias("delinquency_bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("exposure").cast(SUM_TYPE).alias("exposure"))

    chances = default_probabilities(_moves(months), horizon).select(F.col("product_type").alias("_product"), "chances")
    place = F.array_position(F.array(*map(F.lit, BUCKETS)), F.col("delinquency_bucket")).cast("int")
    unmoved = F.when(F.col("delinquency_bucket") == BUCKETS[-1], 1.0).otherwise(0.0)
    chance = F.coalesce(F.get("chances", place - 1), unmoved)
    return (cells.join(chances, F.col("product_type").eqNullSafe(F.col("_product")), "left")
            .select("product_type", "delinquency_bucket", "loans", "exposure", chance.alias("default_probability"),
                    (F.col("exposure").cast("double") * chance).alias("expected_loss")))


def _moves(months: DataFrame) -> DataFrame:
    """``product_type``, ``bucket`` and ``next_bucket`` for every loan-month followed by another."""
    order = Window.partitionBy("loan_id", "product_type").orderBy("month")
    follows = F.lead("month").over(order) == F.col("month") + 1
    return (months.where("bucket IS NOT NULL")
            .select("product_type", "bucket", F.when(follows, F.lead("bucket").over(order)).alias("next_bucket"))
            .where("next_bucket IS NOT NULL"))


def default_probabilities(moves: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per product, ``chances``: for each of ``BUCKETS`` that of reaching the last one within ``horizon`` moves.

    The shares of moves form a small matrix per product, which is applied
    ``horizon`` times within one expression.
    """
    def share(start: str, end: str) -> Column:
        leaving = F.count_if(F.col("bucket") == start)
        return F.coalesce(F.try_divide(
            F.count_if((F.col("bucket") == start) & (F.col("next_bucket") == end)).cast("double"), leaving), F.lit(0.0))

    defaulted = F.array(*[F.lit(float(bucket == BUCKETS[-1])) for bucket in BUCKETS])
    matrix = F.array(*[F.array(*[share(start, end) for end in BUCKETS]) for start in BUCKETS[:-1]], defaulted)

    def one_move(chances: Column, _: Column) -> Column:
        return F.transform("matrix", lambda row: F.aggregate(
            F.zip_with(row, chances, lambda part, chance: part * chance), F.lit(0.0), lambda total, term: total + term))

    return moves.groupBy("product_type").agg(matrix.alias("matrix")).select(
        "product_type", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), defaulted, one_move).alias("chances"))
