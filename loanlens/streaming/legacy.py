"""Streaming loads of legacy export lines and newer export files.

* ``run_repayment_load`` appends newly arrived repayment lines to a legacy
  repayments table, and lines it cannot bind to a table beside it.  Lines already loaded by an earlier batch (a file
  delivered again) are removed by an anti join against the keys the earlier
  batches wrote, so a redelivery any time later adds nothing.
* ``run_monthly_collections`` keeps monthly totals of on-time repayment
  records.  The lateness rule is a per-record test (arrival after the end of
  the month following the due month), applied before de-duplication against
  the keys earlier batches counted, so it does not depend on how lines fall
  into batches or on the order files are processed.
* ``run_export_load`` appends whole quoted CSV export files to a table; file names are
  de-duplicated in the state store (one small entry per file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions.columns import strict_date
from loanlens.schemas import LEGACY_TABLES, LOAN_APPLICATIONS
from loanlens.sources import catalog, legacy_lines, quoted_csv
from loanlens.streaming.runner import batch_folders, latest_batch_before, run_to_end, table_over_batches

QUARANTINE = ("file_name string, line_number bigint, line string, expected_fields int, found_fields int, "
              "reason string")
MONTHLY_TOTALS = "month string, records bigint, amount_due decimal(20,2), amount_paid decimal(20,2)"


def _month_folder(file_name):
    """The export month of a file name, or ``unknown`` when the name carries none."""
    month = legacy_lines.file_month(file_name)
    return F.when(month == "", F.lit("unknown")).otherwise(month)


class RepaymentLoadSink:
    """``foreachBatch`` sink appending bound repayment lines and quarantining the rest.

    Output folders are ``<root>/batch_id=<n>/file_month=<YYYYMM>/``.  Lines
    already loaded by earlier batches are found by an anti join that reads
    only the export months present in the batch (a handful of values), so
    the cost of a batch does not grow with the whole load history.
    """

    def __init__(self, target_root: str, quarantine_root: str):
        self.target_root, self.quarantine_root = target_root, quarantine_root

    def _loaded_keys(self, spark: SparkSession, batch_id: int, months: list[str]) -> DataFrame | None:
        keys = None
        for root in (self.target_root, self.quarantine_root):
            earlier = batch_folders(spark, root, before=batch_id)
            if earlier is not None:
                k = earlier.where(F.col("file_month").cast("string").isin(months)).select(
                    F.col("file_month").cast("string").alias("file_month"), "file_name", "line_number")
                keys = k if keys is None else keys.unionByName(k)
        return keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = legacy_lines.first_deliveries(
            batch.where(F.col("file_name").startswith(legacy_lines.PREFIXES["loan_repayments"])))
        lines = lines.withColumn("file_month", _month_folder(F.col("file_name")))
        months = [r[0] for r in lines.select("file_month").distinct().collect()]
        keys = self._loaded_keys(spark, batch_id, months) if months else None
        if keys is not None:
            lines = lines.join(keys, ["file_month", "file_name", "line_number"], "left_anti")
        split = legacy_lines.table_lines(lines, "loan_repayments")
        bound = legacy_lines.bind(split, "loan_repayments", keep=["file_name", "line_number", "arrived_at", "file_month"])
        (bound.write.mode("overwrite").partitionBy("file_month")
         .parquet(f"{self.target_root}/batch_id={batch_id}"))
        (legacy_lines.quarantine(split, "loan_repayments").withColumn("file_month", _month_folder(F.col("file_name")))
         .write.mode("overwrite").partitionBy("file_month").parquet(f"{self.quarantine_root}/batch_id={batch_id}"))


def run_repayment_load(spark: SparkSession, lines_stream: DataFrame, table: str, state_root: str) -> DataFrame:
    """Append all new lines to ``table`` and, where they don't fit, to ``<table>_quarantine``; return the table.

    ``state_root`` holds the checkpoint and the files of both tables; reuse it
    to load only what has arrived since.
    """
    sink = RepaymentLoadSink(f"{state_root}/loan_repayments", f"{state_root}/quarantine")
    run_to_end(lines_stream, sink, f"{state_root}/checkpoint")
    table_over_batches(spark, f"{table}_quarantine", sink.quarantine_root, StructType.fromDDL(QUARANTINE))
    return table_over_batches(spark, table, sink.target_root, LEGACY_TABLES["loan_repayments"])


def on_time_records(lines: DataFrame) -> DataFrame:
    """Bound repayment records with a strict due date that arrived in time.

    Too late means arriving after the end of the calendar month following
    the due month (UTC).
    """
    split = legacy_lines.table_lines(
        lines.where(F.col("file_name").startswith(legacy_lines.PREFIXES["loan_repayments"])), "loan_repayments")
    bound = legacy_lines.bind(split, "loan_repayments", keep=["file_name", "line_number", "arrived_at"])
    due = strict_date("repayment_date")
    # Midnight in UTC, whatever the session's time zone.
    deadline = F.timestamp_seconds(F.unix_date(F.add_months(F.trunc(due, "month"), 2)).cast("long") * 86_400)
    return (bound.withColumn("_due", due)
            .where(F.col("_due").isNotNull() & (F.col("arrived_at") < deadline)))


class MonthlyCollectionsSink:
    """``foreachBatch`` sink keeping monthly totals of on-time repayment records.

    Per batch: on-time records are de-duplicated within the batch and, by an
    anti join, against the keys counted by earlier batches (read only for
    the export months present); their keys and a cumulative snapshot of the
    monthly totals are written to this batch's folders; the table is
    rebuilt from the snapshot.  The lateness rule is per record, so the
    totals do not depend on batching or on the order files are processed.
    """

    def __init__(self, keys_root: str, totals_root: str, table: str):
        self.keys_root, self.totals_root, self.table = keys_root, totals_root, table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = (on_time_records(batch).withColumn("file_month", _month_folder(F.col("file_name")))
                   .dropDuplicates(["file_name", "line_number"]))
        months = [r[0] for r in records.select("file_month").distinct().collect()]
        earlier = batch_folders(spark, self.keys_root, before=batch_id) if months else None
        if earlier is not None:
            seen = earlier.where(F.col("file_month").cast("string").isin(months)).select(
                F.col("file_month").cast("string").alias("file_month"), "file_name", "line_number")
            records = records.join(seen, ["file_month", "file_name", "line_number"], "left_anti")
        records = records.persist()
        try:
            (records.select("file_name", "line_number", "file_month").write.mode("overwrite")
             .partitionBy("file_month").parquet(f"{self.keys_root}/batch_id={batch_id}"))
            totals = records.groupBy(F.date_format("_due", "yyyy-MM").alias("month")).agg(
                F.count(F.lit(1)).alias("records"), F.sum("amount_due").alias("amount_due"),
                F.sum("amount_paid").alias("amount_paid"))
            latest = latest_batch_before(spark, self.totals_root, batch_id)
            if latest is not None:
                totals = totals.unionByName(spark.read.parquet(f"{self.totals_root}/batch_id={latest}"))
            snapshot = totals.groupBy("month").agg(
                F.sum("records").cast("bigint").alias("records"),
                F.sum("amount_due").cast("decimal(20,2)").alias("amount_due"),
                F.sum("amount_paid").cast("decimal(20,2)").alias("amount_paid"))
            path = f"{self.totals_root}/batch_id={batch_id}"
            snapshot.write.mode("overwrite").parquet(path)
        finally:
            records.unpersist()
        catalog.write_table(spark.read.parquet(path), self.table)


def run_monthly_collections(spark: SparkSession, lines_stream: DataFrame, table: str, state_root: str) -> DataFrame:
    """Process all available export lines into the monthly totals ``table``; return it."""
    sink = MonthlyCollectionsSink(f"{state_root}/keys", f"{state_root}/totals", table)
    run_to_end(lines_stream, sink, f"{state_root}/checkpoint")
    latest = latest_batch_before(spark, sink.totals_root)
    totals = (spark.createDataFrame([], MONTHLY_TOTALS) if latest is None
              else spark.read.parquet(f"{sink.totals_root}/batch_id={latest}"))
    catalog.write_table(totals, table)
    return spark.table(table)


class ExportLoadSink:
    """``foreachBatch`` sink appending the records of newly seen export files."""

    def __init__(self, target_root: str):
        self.target_root = target_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (quoted_csv.parse_export_files(batch)
         .write.mode("overwrite").parquet(f"{self.target_root}/batch_id={batch_id}"))


def run_export_load(spark: SparkSession, files_stream: DataFrame, table: str, state_root: str) -> DataFrame:
    """Append the records of every export file not loaded before to ``table``; return the table."""
    new_files = files_stream.dropDuplicates(["file_name"])
    sink = ExportLoadSink(f"{state_root}/loan_applications")
    run_to_end(new_files, sink, f"{state_root}/checkpoint")
    return table_over_batches(spark, table, sink.target_root, LOAN_APPLICATIONS)
