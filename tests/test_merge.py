"""The keyed upsert gives the same table whatever the batches, their order or repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.jobs import legacy
from loanlens.sources import legacy_lines, tables
from tests.conftest import tables_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_order_and_batch_independent(spark):
    lines = tables.legacy_export_lines(spark, tables_folder("odd"))
    records = legacy_lines.repayment_records(lines)
    spark.sql("CREATE DATABASE IF NOT EXISTS merge_test")
    spark.sql("DROP TABLE IF EXISTS merge_test.once")
    once = _rows(legacy.merge_batch(spark, records, "merge_test.once"))
    # Newest files first, in three batches, then everything again.
    spark.sql("DROP TABLE IF EXISTS merge_test.batched")
    cut1, cut2 = "loan_repayments_2024", "loan_repayments_2023"
    legacy.merge_batch(spark, records.where(F.col("file_name") >= cut1), "merge_test.batched")
    legacy.merge_batch(spark, records.where((F.col("file_name") < cut1) & (F.col("file_name") >= cut2)),
                       "merge_test.batched")
    legacy.merge_batch(spark, records.where(F.col("file_name") < cut2), "merge_test.batched")
    assert _rows(spark.table("merge_test.batched")) == once
    again = _rows(legacy.merge_batch(spark, records, "merge_test.batched"))
    assert again == once
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids)) and None not in ids
