"""Arrears, schedules and month-end positions on hand-worked loans; all rows are made up."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from loanlens.plans import portfolio
from loanlens.schemas import LOAN_APPLICATIONS, LOAN_REPAYMENTS


def day(text):
    return dt.date.fromisoformat(f"2024-{text}")


def applications(spark, *rows):
    """Applications as (id, status, disbursement, amount)."""
    return spark.createDataFrame([(key, "c1", day("01-01"), "Auto Loan", "Used", Decimal(amount), None, status, None, paid_out,
                                   None, Decimal(50)) for key, status, paid_out, amount in rows], LOAN_APPLICATIONS)


def repayments(spark, *rows):
    """Repayments as (id, loan, date, due, paid, days past due)."""
    return spark.createDataFrame([(key, loan, day(date), Decimal(due), Decimal(paid), "Paid", days)
                                  for key, loan, date, due, paid, days in rows], LOAN_REPAYMENTS)


def in_pieces(spark, path, pieces=5):
    """Made-up repayments stored in several files, each too large to be read with another."""
    rows = [(f"r{n}", f"L{n % 7}", "01-31", 100, 50, n % 3) for n in range(50)]
    repayments(spark, *rows).repartition(pieces).write.parquet(str(path))
    return spark.read.parquet(str(path))


@pytest.fixture
def file_per_task(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_versions_are_compared_in_more_tasks_for_a_larger_table(spark, tmp_path, file_per_task):
    rows = in_pieces(spark, tmp_path / "repayments")
    found = portfolio.current_repayments(rows)
    assert found.rdd.getNumPartitions() >= 4 * 5 and found.count() == 50
