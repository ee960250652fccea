"""Physical plans: no Python evaluation, no unplanned Cartesian products, pushed-down filters."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from loanlens.jobs import analytics, documents, legacy, quality
from tests.conftest import data_root

JOBS = {
    **{n: getattr(analytics, n) for n in [
        "customer_scorecard_exact_status", "customer_loan_summary", "repayment_metrics", "customer_segment",
        "rating_distribution", "life_event_portfolio", "applications_with_repayments", "delinquency_by_channel",
        "top_delinquents", "bucket_lookup", "delinquency_input_counts", "repayment_facts", "approved_loans",
        "past_due_repayments", "approval_funnel", "collection_rate_by_product", "vintage_delinquency",
        "disbursement_lag_by_product", "channel_product_costs", "approx_days_past_due_quantiles",
        "approx_distinct_customers_by_channel", "delinquency_roll_rates", "channel_acquisition_cost",
        "outstanding_exposure", "early_payment_default", "collection_curve", "portfolio_at_risk"]},
    **{n: getattr(quality, n) for n in [
        "check_application_rules", "check_repayment_rules", "check_primary_keys", "check_foreign_keys",
        "repeated_repayment_ids", "status_variants", "distinct_repayments", "profile_repayments_approx"]},
    **{n: getattr(legacy, n) for n in ["legacy_quarantine", "conform_legacy_customers", "late_legacy_records"]},
    **{n: getattr(documents, n) for n in ["application_details", "wrap_descriptions", "format_requested_amount"]},
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(JOBS[name](spark, os.path.join(data_root(), "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_grid_is_the_only_cartesian_product(spark):
    text = plan_text(analytics.channel_product_grid(spark, os.path.join(data_root(), "sf0.001")))
    assert "CartesianProduct" in text or "BroadcastNestedLoopJoin" in text


def test_filters_and_columns_reach_the_scan(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    text = plan_text(analytics.approved_loans(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(application_status), EqualTo(application_status,Approved)]" in text
    text = plan_text(analytics.past_due_repayments(spark, tables_dir))
    assert "GreaterThan(days_past_due,0)" in text
    text = plan_text(analytics.approval_funnel(spark, tables_dir))
    assert "ReadSchema: struct<product_type:string,loan_amount:decimal(10,2),application_status:string>" in text


@pytest.mark.parametrize("job", ["top_delinquents", "early_payment_default"])
def test_top_k_is_trimmed_before_the_shuffle(spark, job):
    text = plan_text(getattr(analytics, job)(spark, os.path.join(data_root(), "sf0.001")))
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text
