"""Both systems in one table, and application forms read back."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.jobs import consolidation as jobs, documents as form_jobs
from loanlens.jobs.exports import merge_application_exports
from loanlens.plans import documents
from loanlens.plans.consolidation import consolidated_portfolio
from loanlens.schemas import LOAN_APPLICATIONS
from loanlens.sources import tables
from tests.compare import duckdb_rows
from tests.conftest import tables_folder
from loanlens.plans.reference import reference_sql

LATEST = """SELECT * FROM loan_repayments QUALIFY row_number() OVER (PARTITION BY repayment_id
            ORDER BY days_past_due DESC NULLS LAST, amount_paid, repayment_date DESC, amount_due DESC, loan_id DESC) = 1"""


def test_equal_ids_of_two_systems_stay_apart(spark):
    # Made-up applications and repayments.
    def app(key, amount):
        values = {"application_id": key, "loan_amount": amount}
        return [values.get(name) for name in LOAN_APPLICATIONS.names]

    from decimal import Decimal as D
    schema = "loan_id string, amount_due decimal(10,2), amount_paid decimal(10,2), days_past_due int"
    newer = spark.createDataFrame([app("x", D(1)), app("x", D(1)), app("x", D(2)), app(None, D(3))], LOAN_APPLICATIONS)
    older = spark.createDataFrame([app("x", D(1)), app("y", D(4))], LOAN_APPLICATIONS)
    found = consolidated_portfolio({
        "current": (newer, spark.createDataFrame([("x", D(5), D(4), 3), ("x", D(5), None, None), (None, D(9), D(9), 9)], schema)),
        "legacy": (older, spark.createDataFrame([("x", D(7), D(7), None)], schema))})
    assert sorted(((row.source_system, row.application_id or "", int(row.loan_amount), row.repayments, int(row.total_due),
                    int(row.total_paid), row.max_days_past_due) for row in found.collect()), key=str) == [
        ("current", "", 3, 0, 0, 0, None), ("current", "x", 1, 2, 10, 4, 3), ("current", "x", 2, 2, 10, 4, 3),
        ("legacy", "x", 1, 1, 7, 7, None), ("legacy", "y", 4, 0, 0, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    tables_dir = tables_folder(folder)
    expected = Counter()
    current = {tuple(row) for row in merge_application_exports(spark, tables_dir).collect()}
    legacy = set(duckdb_rows(reference_sql("conform_legacy_applications"), tables_dir)[1])
    for system, apps, sql in (("current", current, LATEST), ("legacy", legacy, reference_sql("merge_legacy_repayments"))):
        names, rows = duckdb_rows(sql, tables_dir)
        loan, due, paid, days = (names.index(name) for name in ("loan_id", "amount_due", "amount_paid", "days_past_due"))
        per_loan = {}
        for row in rows:
            per_loan.setdefault(row[loan], []).append(row)
        for app in apps:
            own = per_loan.get(app[0], []) if app[0] is not None else []
            expected[(system, *app, len(own), sum(row[due] or 0 for row in own), sum(row[paid] or 0 for row in own),
                      max((row[days] for row in own if row[days] is not None), default=None))] += 1
    for _ in range(2):
        assert Counter(tuple(row) for row in jobs.consolidated_portfolio(spark, tables_dir).collect()) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forms_come_back_unchanged(spark, folder):
    """Fields equal the joined rows the forms were made from; forms broken by line breaks are set aside."""
    tables_dir = tables_folder(folder)
    details = form_jobs.application_details(spark, tables_dir)

    def text(name):
        return F.coalesce(name, F.lit(""))

    printed = details.select(
        "application_id", F.concat(text("first_name"), F.lit(" "), text("last_name")).alias("full_name"),
        *[F.nullif(name, F.lit("")).alias(name) for name in ("email", "phone_number")], "application_date",
        *[F.nullif(name, F.lit("")).alias(name) for name in ("product_type", "sub_product")], "loan_amount",
        F.nullif(F.trim(F.regexp_replace("description", r"\s+", " ")), F.lit("")).alias("description"),
        F.nullif("application_channel", F.lit("")).alias("application_channel"))
    found = form_jobs.extract_application_forms(spark, tables_dir)
    aside = spark.table(form_jobs.UNREAD_FORMS).count()
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, printed.distinct().collect()))
    assert aside == 0


def test_odd_documents_are_set_aside(spark):
    # Made-up forms, of which only the first and the fifth are whole.
    head = [*documents.HEAD_LABELS[:9], "Requested Amount: $1,234.50", "Loan Description:"]
    good = "\n".join([*head, "one", "two three", "Application Channel: Web ", documents.FOOTER])
    short = "\n".join([*head, "Application Channel: ", documents.FOOTER])
    docs = [("loan_application_a", good), ("loan_application_b", good.replace("Email: ", "Mail: ")), ("c", ""), ("d", None),
            ("loan_application_loan_application_", short), ("e", "\n".join(documents.HEAD_LABELS)), ("f", good + "\n")]
    frame = spark.createDataFrame(docs, "name string, body string")
    rows = {row.application_id: row for row in documents.read_forms(frame).collect()}
    assert set(rows) == {"a", "loan_application_"}
    assert (str(rows["a"].requested_amount), rows["a"].description, rows["a"].application_channel) == ("1234.50", "one two three", "Web ")
    assert rows["a"].email is None and rows["loan_application_"].description is None
    assert sorted(row.name for row in frame.where(~documents.follows_form()).collect()) == ["c", "d", "e", "f", "loan_application_b"]
