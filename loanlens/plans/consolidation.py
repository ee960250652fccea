"""One table of loan applications from the older and the newer system."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.plans.portfolio import SUM_TYPE


def consolidated_portfolio(systems: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Every distinct application of each system with the totals of its repayments.

    ``systems`` maps a name to applications in the typed layout and their
    repayments, one row each.  Applications only meet repayments of their own
    system, even where identifiers are the same.
    """
    applications, totals = [], []
    for name, (apps, repayments) in systems.items():
        system = F.lit(name).alias("source_system")
        applications.append(apps.select(system, *apps.columns))
        totals.append(repayments.groupBy(system, F.col("loan_id").alias("application_id")).agg(
            F.count(F.lit(1)).alias("repayments"), F.sum("amount_due").alias("total_due"),
            F.sum("amount_paid").alias("total_paid"), F.max("days_past_due").cast("bigint").alias("max_days_past_due")))
    rows = reduce(DataFrame.unionByName, applications).distinct()
    joined = rows.join(reduce(DataFrame.unionByName, totals), ["source_system", "application_id"], "left")
    return joined.select(*rows.columns, F.coalesce("repayments", F.lit(0)).cast("bigint").alias("repayments"),
                         *[F.coalesce(name, F.lit(0)).cast(SUM_TYPE).alias(name) for name in ("total_due", "total_paid")],
                         "max_days_past_due")
