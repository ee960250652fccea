"""Binding the older system's bare CSV export lines to the legacy tables.

Each row of the export-lines table is one text line of a monthly export file,
``<table>_<YYYYMM>_<batch>.csv``.  Line 1 is the header.  Fields are split on
every comma with no quoting; an empty field or ``\\N`` is NULL.  A line whose
field count differs from its table's is set aside (quarantined) rather than
bound.  Amounts and day counts must be plain number literals, anything else
becomes NULL.  Everything here is a column expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import null_if_marker, plain_decimal, plain_integer, strict_date
from loanlens.schemas import LEGACY_TABLES

PREFIXES = {name: f"{name}_" for name in LEGACY_TABLES}


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Each (file, line number) once, as first delivered.

    A file delivered again repeats its lines with a later ``arrived_at``;
    keeping the earliest copy of every line makes a redelivery add nothing.
    Partial aggregation keeps the shuffle to one row per line and task.
    """
    first = F.min(F.struct("arrived_at", "line")).alias("_first")
    return (lines.groupBy("file_name", "line_number").agg(first)
            .select("file_name", "line_number", "_first.line", "_first.arrived_at"))


def table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Data lines of one table's files: header and empty lines skipped, one CR removed.

    Adds ``text`` (the line without its trailing carriage return),
    ``fields`` (comma-split) and ``found_fields``.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    selected = (lines.where(F.col("file_name").startswith(PREFIXES[table]))
                .withColumn("text", text)
                .where((F.col("line_number") != 1) & (F.col("text") != "")))
    return (selected.withColumn("fields", F.split("text", ",", -1))
            .withColumn("found_fields", F.size("fields")))


def _bind_field(raw, dtype: T.DataType):
    value = null_if_marker(raw)
    if isinstance(dtype, T.DecimalType):
        return plain_decimal(value, dtype.simpleString())
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return plain_integer(value, dtype.simpleString())
    return value


def bind(split_lines: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of lines with exactly the table's field count, bound by position."""
    layout = LEGACY_TABLES[table]
    good = split_lines.where(F.col("found_fields") == len(layout.fields))
    cols = [_bind_field(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(layout.fields)]
    return good.select(*cols, *(keep or []))


def quarantine(split_lines: DataFrame, table: str) -> DataFrame:
    """Lines whose field count differs from the table's, with the reason."""
    expected = len(LEGACY_TABLES[table].fields)
    bad = split_lines.where(F.col("found_fields") != expected)
    return bad.select("file_name", "line_number", F.col("text").alias("line"),
                      F.lit(expected).cast("int").alias("expected_fields"),
                      F.col("found_fields").cast("int").alias("found_fields"),
                      F.lit("field_count").alias("reason"))


def load_table(lines: DataFrame, table: str) -> DataFrame:
    """The legacy table's rows from all export lines (redeliveries counted once)."""
    return bind(table_lines(first_deliveries(lines), table), table)


def conform_customers(legacy: DataFrame) -> DataFrame:
    """Legacy customers in the typed layout: renamed columns, strictly parsed dates."""
    return legacy.select("customer_id", "first_name", "last_name",
                         strict_date("date_of_birth").alias("date_of_birth"), "email",
                         F.col("phone").alias("phone_number"),
                         strict_date("registration_date").alias("creation_date"), "life_event")


def conform_applications(legacy: DataFrame) -> DataFrame:
    """Legacy applications in the typed 12-column layout, bound by name.

    ``sub_product`` and ``description`` do not exist in the legacy layout
    and become typed NULLs; the three dates are parsed strictly.
    """
    return legacy.select("application_id", "customer_id",
                         strict_date("application_date").alias("application_date"), "product_type",
                         F.lit(None).cast("string").alias("sub_product"),
                         F.col("loan_amount").cast("decimal(10,2)").alias("loan_amount"),
                         F.lit(None).cast("string").alias("description"), "application_status",
                         strict_date("approval_date").alias("approval_date"),
                         strict_date("disbursement_date").alias("disbursement_date"),
                         "application_channel",
                         F.col("marketing_cost").cast("decimal(10,2)").alias("marketing_cost"))


def file_month(file_name_col, table: str = "loan_repayments"):
    """The six ``YYYYMM`` digits after the table prefix of an export file name."""
    return F.regexp_extract(file_name_col, f"^{PREFIXES[table]}([0-9]{{6}})", 1)


def late_records(lines: DataFrame) -> DataFrame:
    """Repayment records delivered in a later month's file than the month they fall due."""
    bound = bind(table_lines(first_deliveries(lines), "loan_repayments"), "loan_repayments",
                 keep=["file_name", "line_number"])
    month = file_month(F.col("file_name"))
    due = strict_date("repayment_date")
    with_months = (bound.select("file_name", "line_number", "repayment_id", due.alias("repayment_date"),
                                month.alias("file_month"))
                   .where(F.col("repayment_date").isNotNull() & (F.length("file_month") == 6)))
    file_index = (F.substring("file_month", 1, 4).cast("int") * 12 + F.substring("file_month", 5, 2).cast("int"))
    due_index = F.year("repayment_date") * 12 + F.month("repayment_date")
    return (with_months.withColumn("months_late", (file_index - due_index).cast("int"))
            .where(F.col("months_late") > 0))


def repayment_records(lines: DataFrame) -> DataFrame:
    """Bound repayment rows with their line's ``arrived_at``, ``file_name`` and ``line_number``.

    Redeliveries are *not* removed; merging keeps one version per id anyway.
    """
    return bind(table_lines(lines, "loan_repayments"), "loan_repayments",
                keep=["arrived_at", "file_name", "line_number"])


def record_versions(records: DataFrame) -> DataFrame:
    """Every version of a repayment record with the period in which it was current.

    ``records`` are those of ``repayment_records``.  In order of arrival, a
    record that differs from the one before it starts a new version.  The last
    version has no ``valid_to``.  Records without ``repayment_id`` are dropped.
    """
    values = [f.name for f in LEGACY_TABLES["loan_repayments"].fields]
    order = Window.partitionBy("repayment_id").orderBy("arrived_at", "file_name", "line_number", *values[1:])
    content = F.struct(*values)
    starts = records.where("repayment_id IS NOT NULL").select(
        *values, "arrived_at", "file_name", "line_number",
        (~content.eqNullSafe(F.lag(content).over(order))).alias("starts")).where("starts")
    return starts.select("repayment_id", F.row_number().over(order).alias("version"), *values[1:],
                         F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(order).alias("valid_to"))


MERGE_COLUMNS = [f.name for f in LEGACY_TABLES["loan_repayments"].fields] + ["arrived_at", "file_name", "line_number"]
