"""A small hand-worked portfolio: bucket edges, NULLs, ties, orphans and status case.

All rows are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.operators import joins, quality
from loanlens.plans import delinquency, portfolio, scorecard

D = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def golden(spark):
    customers = [("c1", "Ada", "Stone", "Retirement"), ("c2", "Bo", "Reed", "Marriage"), ("c3", "Cy", "Moss", None),
                 ("c4", "Di", "Frost", "Retirement"), ("c5", "Ed", "Lake", "New Job"), ("c6", "Flo", "Park", "Divorce"),
                 ("c7", "Gus", None, "Relocation")]
    apps = [("a1", "c1", "Auto Loan", "1200.00", "Approved", "60.00"), ("a2", "c1", "Home Loan", "800.00", "Rejected", "40.00"),
            ("a3", "c2", "Auto Loan", "2400.00", "Approved", "100.00"), ("a4", "c3", "Home Loan", "3600.00", "APPROVED", "90.00"),
            ("a5", "c4", "Auto Loan", "0.00", "Pending", "50.00"), ("a6", "c6", "Home Loan", "1200.00", "Approved", "75.00"),
            ("a7", "c7", "Home Loan", "6000.00", "Approved", "300.00"), ("a8", "c9", "Auto Loan", "600.00", "Approved", "55.00")]
    reps = [("r01", "a1", "100.00", "Paid", 0), ("r02", "a1", "100.00", "Late", 1), ("r03", "a1", "50.00", "Late", 29),
            ("r04", "a1", "0.00", "Defaulted", 30), ("r05", "a3", "200.00", "Late", 29), ("r06", "a3", "100.00", "Late", 15),
            ("r07", "a3", "0.00", "Defaulted", 59), ("r08", "a3", "0.00", "Defaulted", 60), ("r09", "a3", "200.00", "Paid", None),
            ("r10", "a4", "300.00", "LATE", 30), ("r11", "a6", "100.00", "Paid", 0), ("r12", "a7", "0.00", "Defaulted", 89),
            ("r13", "a7", "0.00", "Defaulted", 90), ("r14", "a7", "0.00", "Defaulted", 121), ("r15", "a8", "50.00", "Late", 5),
            ("r16", "a9", "10.00", "Paid", 0)]
    c = spark.createDataFrame([(i, f, l, D, None, None, D, e) for i, f, l, e in customers], schemas.CUSTOMERS)
    a = spark.createDataFrame([(i, cu, D, p, "x", Decimal(amt), None, st, None, None, None, Decimal(cost))
                               for i, cu, p, amt, st, cost in apps], schemas.LOAN_APPLICATIONS)
    r = spark.createDataFrame([(i, loan, D, Decimal("100.00"), Decimal(paid), st, days)
                               for i, loan, paid, st, days in reps], schemas.LOAN_REPAYMENTS)
    return c, a, r


def test_scorecard_rows_in_report_order(golden):
    c, a, r = golden
    rows = scorecard.sort_scorecard(scorecard.customer_scorecard(c, a, r)).collect()
    got = [(x.customer_id, x.total_applications, x.approved_applications, str(x.total_loan_amount), x.total_repayments,
            None if x.total_amount_paid is None else str(x.total_amount_paid), x.avg_days_past_due, x.late_payments,
            x.marketing_cost_percentage, x.late_payment_percentage, x.customer_rating) for x in rows]
    assert got == [
        ("c7", 1, 1, "6000.00", 3, "0.00", 100.0, 0, 5.0, 0.0, "Poor"),
        ("c3", 1, 1, "3600.00", 1, "300.00", 30.0, 1, 2.5, 100.0, "Good"),
        ("c2", 1, 1, "2400.00", 5, "500.00", 40.75, 2, 4.17, 40.0, "Fair"),
        ("c1", 2, 1, "2000.00", 4, "250.00", 15.0, 2, 5.0, 50.0, "Good"),
        ("c6", 1, 1, "1200.00", 1, "100.00", 0.0, 0, 6.25, 0.0, "Excellent"),
        ("c4", 1, 0, "0.00", None, None, None, None, None, None, "Poor"),
    ]


def test_exact_status_scorecard_only_counts_upper_case(golden):
    c, a, r = golden
    rows = {x.customer_id: x for x in scorecard.customer_scorecard(c, a, r, exact_status=True).collect()}
    assert rows["c3"].approved_applications == 1 and rows["c3"].late_payments == 1
    assert rows["c3"].late_payment_percentage == 100.0
    for cid in ["c1", "c2", "c6", "c7"]:
        assert rows[cid].approved_applications == 0 and rows[cid].late_payments == 0


def test_segment_and_orphans(golden):
    c, a, r = golden
    seg = scorecard.customer_segment(scorecard.customer_scorecard(c, a, r)).collect()
    assert [x.customer_id for x in seg] == ["c1"]
    fk = (quality.check_foreign_key(a, "application_id", "customer_id", c, "customer_id", "applications_customers")
          .unionByName(quality.check_foreign_key(r, "repayment_id", "loan_id", a, "application_id",
                                                 "repayments_applications")))
    assert sorted(x.child_id for x in fk.collect()) == ["a8", "r16"]


def test_delinquency_rates_and_top(golden):
    c, a, r = golden
    rates = delinquency.sort_report(delinquency.delinquency_rates(c, a, r)).collect()
    assert [(x.product_type, x.delinquency_bucket, x["count"], x.total_payments, x.delinquency_rate) for x in rates] == [
        ("Auto Loan", "1-29 Days", 4, 9, 44.44), ("Auto Loan", "30-59 Days", 2, 9, 22.22),
        ("Auto Loan", "60-89 Days", 1, 9, 11.11), ("Auto Loan", "Current", 2, 9, 22.22),
        ("Home Loan", "60-89 Days", 1, 4, 25.0), ("Home Loan", "90+ Days", 2, 4, 50.0),
        ("Home Loan", "Current", 1, 4, 25.0)]
    top = delinquency.top_delinquents(c, a, r).orderBy("product_type", "delinquency_bucket", "rank").collect()
    cells = {}
    for x in top:
        cells.setdefault((x.product_type, x.delinquency_bucket), []).append(f"{x.customer_id}:{x.days_past_due}")
    assert cells == {("Auto Loan", "1-29 Days"): ["c1:29", "c2:29", "c2:15"],
                     ("Auto Loan", "30-59 Days"): ["c2:59", "c1:30"], ("Auto Loan", "60-89 Days"): ["c2:60"],
                     ("Home Loan", "60-89 Days"): ["c7:89"], ("Home Loan", "90+ Days"): ["c7:121", "c7:90"]}
    assert [x.customer_name for x in top if x.customer_id == "c7"] == [None, None, None]


def test_report_is_wide_and_current_is_empty(golden):
    c, a, r = golden
    report = {(x.product_type, x.delinquency_bucket): x for x in delinquency.delinquency_report(c, a, r).collect()}
    assert len(report) == 7
    current = report[("Auto Loan", "Current")]
    assert current.customer_1_id is None and current.customer_1_name is None
    cell = report[("Auto Loan", "1-29 Days")]
    assert (cell.customer_1_id, cell.customer_1_days_past_due, cell.customer_1_name) == ("c1", 29, "Ada Stone")
    assert (cell.customer_3_id, cell.customer_3_days_past_due) == ("c2", 15)
    assert report[("Auto Loan", "60-89 Days")].customer_2_id is None


def test_edge_cases_negative_days_and_duplicates(spark, golden):
    c, a, r = golden
    extra = spark.createDataFrame([("r17", "a1", D, Decimal("1.00"), Decimal("1.00"), "Paid", -3),
                                   ("r01", "a1", D, Decimal("100.00"), Decimal("100.00"), "Paid", 0)],
                                  schemas.LOAN_REPAYMENTS)
    r2 = r.unionByName(extra)
    rates = {(x.product_type, x.delinquency_bucket): x["count"] for x in delinquency.delinquency_rates(c, a, r2).collect()}
    assert rates[("Auto Loan", "Current")] == 4
    metrics = {x.customer_id: x for x in scorecard.repayment_metrics(a, r2).collect()}
    assert metrics["c1"].total_repayments == 5
    empty = spark.createDataFrame([], schemas.LOAN_REPAYMENTS)
    assert delinquency.delinquency_rates(c, a, empty).count() == 0
    assert scorecard.customer_scorecard(c, a, empty).where(F.col("total_repayments").isNotNull()).count() == 0


def test_results_hold_when_spark_splits_a_busy_key(spark):
    # Made-up rows: one customer and one of its loans hold most rows, spread over many input partitions.
    owners = ["busy"] * 300 + [f"c{i}" for i in range(40)] + [None, "unknown"]
    a = spark.createDataFrame([(f"a{i}", c, D, "Auto Loan", "x", Decimal("1.00"), None, "Approved", None, None, None,
                                Decimal("1.00")) for i, c in enumerate(owners)], schemas.LOAN_APPLICATIONS).repartition(70)
    c = spark.createDataFrame([(i, "F", "L", None, None, None, None, None)
                               for i in ["busy", "busy", None, "idle", *(f"c{i}" for i in range(40))]], schemas.CUSTOMERS)
    loans = ["a0"] * 2_000 + [f"a{i}" for i in range(300, 342)] + ["a999", None]
    r = spark.createDataFrame([(f"r{i}", loan, D, Decimal("1.00"), Decimal("1.00"), "Paid", 0)
                               for i, loan in enumerate(loans)], schemas.LOAN_REPAYMENTS).repartition(70)
    splitting = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                 "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                 "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {key: spark.conf.get(key) for key in splitting}
    try:
        for key, value in splitting.items():
            spark.conf.set(key, value)
        held = joins.customers_with_applications(c, a).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count("application_id").alias("applications")).collect()
        facts = joins.repayment_facts(r, a, c).groupBy("customer_id").count().collect()
        metrics = {x.customer_id: x.total_repayments for x in scorecard.repayment_metrics(a, r).collect()}
        keys = {x.key_value: (x.occurrences, x.distinct_rows)
                for x in quality.check_primary_key(c, "customer_id", "customers").collect()}
        orphans = {(x.child_id, x.missing_value) for x in quality.check_foreign_key(
            r, "repayment_id", "loan_id", a, "application_id", "repayments_applications").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    each = {f"c{i}": 1 for i in range(40)}
    assert {x.customer_id: (x.rows, x.applications) for x in held} == {
        "busy": (600, 600), None: (1, 0), "idle": (1, 0), **{key: (1, 1) for key in each}}
    assert {x.customer_id: x["count"] for x in facts} == {"busy": 4_000, **each}
    assert metrics == {"busy": 2_000, None: 1, "unknown": 1, **each}
    assert keys == {"busy": (2, 1), None: (1, 1)}
    assert orphans == {("r2042", "a999")}


def test_primary_key_check_tells_copies_from_versions(spark, golden):
    _, _, r = golden
    # Made-up repeats: an exact copy, a conflicting version and a NULL key.
    extra = spark.createDataFrame([("r01", "a1", D, Decimal("100.00"), Decimal("100.00"), "Paid", 0),
                                   ("r02", "a1", D, Decimal("100.00"), Decimal("0.00"), "Late", 3),
                                   (None, "a1", D, Decimal("1.00"), Decimal("1.00"), "Paid", 0)],
                                  schemas.LOAN_REPAYMENTS)
    found = quality.check_primary_key(r.unionByName(extra).repartition(3), "repayment_id", "t").collect()
    assert {x.key_value: (x.occurrences, x.distinct_rows) for x in found} == {"r01": (2, 1), "r02": (2, 2), None: (1, 1)}


def test_foreign_key_check_names_the_missing_value(golden):
    _, a, r = golden
    rows = quality.check_foreign_key(r, "repayment_id", "loan_id", a, "application_id", "repayments_applications").collect()
    assert [(x.child_id, x.missing_value) for x in rows] == [("r16", "a9")]


def test_distinct_repayment_count_with_shared_ids(spark):
    # Made-up rows: ids shared by loans, a loan shared by two customers, a repeated application row.
    apps = [("a1", "c1"), ("a2", "c1"), ("a3", "c2"), ("a3", "c2"), ("a4", "c1"), ("a4", "c2"), ("a5", None),
            ("a6", None)]
    reps = [("x", "a1"), ("x", "a2"), ("y", "a1"), ("y", "a3"), ("z", "a4"), ("w", "a3"), ("w", "a3"),
            ("v", "a5"), ("s", "a5"), ("s", "a6"), ("u", "a9"), (None, "a1"), ("t", None), ("t", "a2")]
    a = spark.createDataFrame([(i, c, D, "Auto Loan", "x", Decimal("1.00"), None, "Approved", None, None, None,
                                Decimal("1.00")) for i, c in apps], schemas.LOAN_APPLICATIONS)
    r = spark.createDataFrame([(i, loan, D, Decimal("1.00"), Decimal("1.00"), "Paid", 0) for i, loan in reps],
                              schemas.LOAN_REPAYMENTS)
    expected = {}
    for rid, loan in reps:
        for app, cust in apps:
            if loan is not None and app == loan:
                expected.setdefault(cust, set())
                if rid is not None:
                    expected[cust].add(rid)
    expected = {c: len(ids) for c, ids in expected.items()}
    assert {x.customer_id: x.total_repayments for x in scorecard.repayment_metrics(a, r).collect()} == expected
    assert expected == {"c1": 4, "c2": 3, None: 2}


@pytest.mark.parametrize("view, sums", [
    (portfolio.collection_rate_by_product, ["repayments", "amount_due", "amount_paid"]),
    (portfolio.vintage_delinquency, ["repayments", "seriously_late", "amount_due"]),
])
def test_repeated_applications_multiply_repayments(golden, view, sums):
    _, a, r = golden
    a = a.withColumn("disbursement_date", F.lit(D))
    once, twice = (view(apps, r).orderBy(F.col("amount_due")).collect() for apps in (a, a.union(a)))
    assert once and [[2 * row[name] for name in sums] for row in once] == [[row[name] for name in sums] for row in twice]
    rate = next(name for name in once[0].asDict() if name.endswith("_rate"))
    assert [row[rate] for row in once] == [row[rate] for row in twice]
