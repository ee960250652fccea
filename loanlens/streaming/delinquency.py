"""Delinquency rates kept current while repayments arrive as a stream.

Each micro-batch of repayments is reduced to fact counts per (product,
bucket) exactly as the batch job does (per-loan counts weighted by the
static application and customer rows).  The weights (one row per approved
loan and product) are computed once per run and stored beside the
checkpoint, so a micro-batch joins them instead of the static tables.

Each batch writes a cumulative snapshot, the latest earlier snapshot plus
its own counts (a few rows per product and bucket), to its own folder, and
rebuilds the rates table from it.  A batch reads one snapshot however long
the stream has run; replaying a batch rewrites its own folder from the same
earlier snapshot, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.delinquency import bucket_counts, owner_weights, share_of_group
from loanlens.sources import catalog
from loanlens.streaming.runner import latest_batch_before, run_to_end


class RatesSink:
    """``foreachBatch`` sink maintaining the delinquency rates table."""

    def __init__(self, weights_path: str, counts_root: str, rates_table: str):
        self.weights_path = weights_path
        self.counts_root, self.rates_table = counts_root, rates_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        weights = spark.read.parquet(self.weights_path)
        counts = bucket_counts(batch, None, None, "product_type", weights=weights)
        latest = latest_batch_before(spark, self.counts_root, batch_id)
        if latest is not None:
            counts = counts.unionByName(spark.read.parquet(f"{self.counts_root}/batch_id={latest}"))
        snapshot = counts.groupBy("product_type", "delinquency_bucket").agg(
            F.sum("count").cast("bigint").alias("count"))
        path = f"{self.counts_root}/batch_id={batch_id}"
        snapshot.write.mode("overwrite").parquet(path)
        catalog.write_table(rates_from_counts(spark.read.parquet(path)), self.rates_table)


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Rates from per-batch counts: sum per cell, then each cell's share of its product."""
    total = counts.groupBy("product_type", "delinquency_bucket").agg(
        F.sum("count").cast("bigint").alias("count"))
    return share_of_group(total, "product_type").select(
        "product_type", "delinquency_bucket", "count", "total_payments", "delinquency_rate")


def run_delinquency_rates(spark: SparkSession, repayments_stream: DataFrame, customers: DataFrame,
                          apps: DataFrame, rates_table: str, state_root: str) -> DataFrame:
    """Process all available repayments into ``rates_table``; return the table.

    ``state_root`` holds the checkpoint and the per-batch counts; reuse it to
    resume after a stop.  The table is set to the latest counts even when
    nothing new has arrived, as another application may not know it yet.
    """
    weights_path = f"{state_root}/owner_weights"
    owner_weights(apps, customers, "product_type").write.mode("overwrite").parquet(weights_path)
    sink = RatesSink(weights_path, f"{state_root}/counts", rates_table)
    run_to_end(repayments_stream, sink, f"{state_root}/checkpoint")
    latest = latest_batch_before(spark, sink.counts_root)
    counts = (spark.createDataFrame([], "product_type string, delinquency_bucket string, count bigint") if latest is None
              else spark.read.parquet(f"{sink.counts_root}/batch_id={latest}"))
    catalog.write_table(rates_from_counts(counts), rates_table)
    return spark.table(rates_table)
