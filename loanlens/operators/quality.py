"""Data-quality checks: rules, keys, references, repeats and spellings.

Every check is one aggregation or one join; none collects fact rows.  A
rule fails on a row when its predicate is false *or NULL*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import canonical_status

def with_domain_check(df: DataFrame, column: str, domain: DataFrame, domain_column: str) -> DataFrame:
    """``df`` with ``<column>_known``: true where ``domain`` has the value, else null."""
    known = domain.select(F.col(domain_column).alias(column)).distinct().withColumn(f"{column}_known", F.lit(True))
    return df.join(known, column, "left")


def check_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule with ``failed_rows`` and ``total_rows``, from a single pass."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(~F.coalesce(pred, F.lit(False))).alias(f"_f{i}") for i, (_, pred) in enumerate(rules)]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("rule_name"),
                              F.col(f"_f{i}").cast("bigint").alias("failed_rows"),
                              F.col("_total").cast("bigint").alias("total_rows"))
                     for i, (name, _) in enumerate(rules)])
    return counts.select(F.inline(rows))


def application_rules() -> list[tuple[str, Column]]:
    """Quality rules of the loan applications table, with its products and channels checked against their domains."""
    c = F.col
    approved = c("application_status") == "Approved"
    both_set = c("approval_date").isNotNull() & c("disbursement_date").isNotNull()
    both_null = c("approval_date").isNull() & c("disbursement_date").isNull()
    return [
        ("application_id_not_null", c("application_id").isNotNull()),
        ("customer_id_not_null", c("customer_id").isNotNull()),
        ("status_allowed", c("application_status").isin("Approved", "Rejected", "Pending")),
        ("product_allowed", c("product_type_known")),
        ("channel_allowed", c("application_channel_known")),
        ("amount_range", c("loan_amount").between(F.lit(1000).cast("decimal(10,2)"),
                                                  F.lit(100000).cast("decimal(10,2)"))),
        ("cost_range", c("marketing_cost").between(F.lit(50).cast("decimal(10,2)"),
                                                   F.lit(500).cast("decimal(10,2)"))),
        ("approval_dates", F.when(approved, both_set).otherwise(both_null)),
        ("date_order", c("approval_date").isNull() | (c("approval_date") >= c("application_date"))),
    ]


def repayment_rules() -> list[tuple[str, Column]]:
    """Quality rules of the loan repayments table."""
    c = F.col
    status, days, paid, due = c("payment_status"), c("days_past_due"), c("amount_paid"), c("amount_due")
    half_down = F.floor(due * 50) / 100
    half_up = F.ceil(due * 50) / 100
    return [
        ("status_allowed", status.isin("Paid", "Late", "Defaulted")),
        ("days_not_null", days.isNotNull()),
        ("days_non_negative", days >= 0),
        ("paid_within_due", (paid >= 0) & (paid <= due)),
        ("status_matches_days", ((status == "Paid") & (days == 0))
         | ((status == "Late") & days.between(1, 29))
         | ((status == "Defaulted") & (days >= 30))),
        ("paid_matches_status", ((status == "Paid") & (paid == due))
         | ((status == "Defaulted") & (paid == 0))
         | ((status == "Late") & ((paid == due) | (paid == half_down) | (paid == half_up)))),
    ]


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if present.

    ``occurrences`` counts rows and ``distinct_rows`` distinct whole rows
    (NULL fields compare equal).
    Spark plans the distinct count as an aggregate over (key, row) first, so
    a hot key spreads over many tasks.
    """
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    counts = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct(whole_row).alias("distinct_rows"))
    return (counts.where((F.col("occurrences") > 1) | F.col(key).isNull())
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "occurrences", "distinct_rows"))


def check_foreign_key(child: DataFrame, child_id: str, reference: str, parent: DataFrame,
                      parent_key: str, relation: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    The anti join runs on distinct reference values, which partial
    aggregation shrinks before the shuffle, so a hot reference costs one row.
    The (usually few) missing values are then matched back to the child rows.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    refs = child.select(F.col(reference).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    missing_refs = refs.join(keys, F.col("_ref") == F.col("_parent_key"), "left_anti")
    missing = child.join(missing_refs, F.col(reference) == F.col("_ref"), "left_semi")
    return missing.select(F.lit(relation).alias("relation"), F.col(child_id).alias("child_id"),
                          F.col(reference).alias("missing_value"))


def repeated_ids(df: DataFrame, key: str, max_col: str, min_col: str) -> DataFrame:
    """Ids recorded more than once, separating exact repeats from conflicting versions."""
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    repeated = df.where(F.col(key).isNotNull())
    counts = repeated.groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(whole_row).alias("versions"),
        F.max(max_col).alias(f"max_{max_col}"),
        F.min(min_col).alias(f"min_{min_col}"))
    return (counts.where(F.col("occurrences") > 1)
            .select(key, "occurrences", "versions", (F.col("versions") > 1).alias("conflicting"),
                    f"max_{max_col}", f"min_{min_col}"))


def status_variants(df: DataFrame, column: str, canonical: list[str]) -> DataFrame:
    """Non-canonical spellings of a status column with their meaning and row count."""
    value = F.col(column)
    odd = df.where(value.isNull() | ~value.isin(*canonical))
    return odd.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(column).alias("column_name"), "value",
        canonical_status("value", canonical).alias("canonical"), "rows")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULL matches NULL, text compared exactly."""
    return df.distinct()


def distinct_domains(costs: DataFrame) -> DataFrame:
    """The product and channel domains of the cost grid, one row per value."""
    products = costs.select(F.lit("product_type").alias("domain"), F.col("product_type").alias("value"))
    channels = costs.select(F.lit("channel").alias("domain"), F.col("channel").alias("value"))
    return products.unionByName(channels).distinct()
