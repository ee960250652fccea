"""Approximate answers stay within their stated tolerances of exact DuckDB answers."""

from __future__ import annotations

import pytest

from loanlens.jobs import analytics, quality
from tests.compare import duckdb_rows
from tests.conftest import tables_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    tables_dir = tables_folder(folder)
    got = {r.application_channel: r for r in analytics.approx_distinct_customers_by_channel(spark, tables_dir).collect()}
    _, exact = duckdb_rows("SELECT application_channel, COUNT(*), COUNT(DISTINCT customer_id) FROM loan_applications "
                           "GROUP BY 1", tables_dir)
    assert len(got) == len(exact)
    for channel, n, distinct in exact:
        assert got[channel].applications == n
        assert abs(got[channel].distinct_customers - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_one_percent_of_rank(spark, folder):
    tables_dir = tables_folder(folder)
    got = {r.product_type: r for r in analytics.approx_days_past_due_quantiles(spark, tables_dir).collect()}
    _, pairs = duckdb_rows(
        "SELECT a.product_type, r.days_past_due FROM loan_repayments r JOIN loan_applications a "
        "ON a.application_id = r.loan_id AND a.application_status = 'Approved' WHERE r.days_past_due IS NOT NULL",
        tables_dir)
    values = {}
    for product, days in pairs:
        values.setdefault(product, []).append(days)
    assert set(got) == set(values)
    for product, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[product].repayments == n
        for q, v in ((0.5, got[product].p50), (0.9, got[product].p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (product, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repayment_profile_exact_parts_and_estimates(spark, folder):
    tables_dir = tables_folder(folder)
    got = {r.column_name: r for r in quality.profile_repayments_approx(spark, tables_dir).collect()}
    cols = ["repayment_id", "loan_id", "repayment_date", "amount_due", "amount_paid", "payment_status", "days_past_due"]
    assert sorted(got) == sorted(cols)
    for c in cols:
        _, [(rows, nulls, distinct)] = duckdb_rows(
            f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}) FROM loan_repayments", tables_dir)
        assert got[c].row_count == rows and got[c].null_count == nulls
        assert abs(got[c].distinct_estimate - distinct) <= 0.05 * distinct
    _, [(lo, hi, mean)] = duckdb_rows("SELECT MIN(days_past_due), MAX(days_past_due), AVG(days_past_due) "
                                      "FROM loan_repayments", tables_dir)
    assert got["days_past_due"].min_value == str(lo) and got["days_past_due"].max_value == str(hi)
    assert abs(got["days_past_due"].mean - mean) < 1e-9
    assert got["payment_status"].mean is None
