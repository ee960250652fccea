"""Expected credit loss and connected borrowers on hand-worked rows and whole tables; all people and loans are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanlens.jobs import analytics
from loanlens.operators.components import connected_groups
from loanlens.plans.borrowers import connected_borrowers
from loanlens.plans.credit_loss import expected_credit_loss
from loanlens.schemas import CUSTOMERS, LOAN_APPLICATIONS, LOAN_REPAYMENTS
from tests.compare import duckdb_rows
from tests.conftest import tables_folder


def application(key, customer, amount=100, status="Approved", product="Auto Loan"):
    return (key, customer, dt.date(2024, 1, 1), product, "Used", Decimal(amount), None, status, None, None, None, Decimal(50))


def test_chances_follow_the_moves(spark):
    apps = spark.createDataFrame([application("L1", "c"), application("L1", "c"), application("L2", "c"),
                                  application("L3", "c", product=None), application("L4", "c", status="Pending")],
                                 LOAN_APPLICATIONS)

    def repaid(key, loan, month, due, paid, days):
        return (key, loan, dt.date(2024, month, 5), Decimal(due), Decimal(paid), "Paid", days)

    rows = [repaid("a1", "L1", 1, 100, 100, 0), repaid("a2", "L1", 2, 100, 40, 95), repaid("a3", "L1", 9, 50, 50, 0),
            repaid("b1", "L2", 1, 100, 100, None), repaid("b2", "L2", 2, 100, 90, -1), repaid("b3", "L2", 4, 100, 0, 45),
            repaid("b3", "L2", 4, 100, 0, 45), repaid("c1", "L3", 8, 70, 70, 0), repaid("d1", "L4", 1, 100, 0, 99)]
    found = expected_credit_loss(apps, spark.createDataFrame(rows, LOAN_REPAYMENTS), dt.date(2024, 6, 30), horizon=2)
    # Of two moves from Current one leads to default: 1/2 after one month, 1/2 + 1/4 after two.
    # Nothing leaves 30-59 Days, and the third loan is not due before the reporting date.
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("Auto Loan", "30-59 Days", 1, Decimal("110.00"), 0.0, 0.0), ("Auto Loan", "90+ Days", 1, Decimal("110.00"), 1.0, 110.0),
        (None, "Current", 1, Decimal("70.00"), 0.0, 0.0)]
    later = expected_credit_loss(apps.where("application_id = 'L2'").unionByName(apps.where("application_id = 'L1'")),
                                 spark.createDataFrame([*rows, repaid("b4", "L2", 6, 10, 0, 0)], LOAN_REPAYMENTS),
                                 dt.date(2024, 6, 30), horizon=2)
    assert {row.delinquency_bucket: row.default_probability for row in later.collect()} == {"Current": 0.75, "90+ Days": 1.0}


def groups_of(links):
    """Members by union-find."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {member: find(member) for member in list(root)}


def test_long_chains_and_hubs(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    hub = [(999, n) for n in range(200, 260)]
    links = [*chain, *hub, (5, 999), (7, 7), (None, 3), (1, 2), (2, 1), (1, 2)]
    found = {row.member: row.group_id for row in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {member: group for member, group in groups_of(links).items() if member != 7}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_contacts(spark):
    def customer(key, email, phone):
        return (key, "A", "B", None, email, phone, dt.date(2024, 1, 1), None)

    people = [customer("a", " Joint@Example.com", None), customer("b", "joint@example.COM ", "+1 (555) 010-9999 x12"),
              customer("c", None, "555.010.9999X7"), customer("d", " ", "12345"), customer("e", "", "12345"),
              customer("f", None, None), customer("c", "late@example.com", None), customer("B", "late@example.com", None)]
    loans = [application("1", "a", 10), application("1", "a", 10), application("1", "a", 20), application("2", "c", 5, "approved")]
    found = connected_borrowers(spark.createDataFrame(people * 2, CUSTOMERS), spark.createDataFrame(loans, LOAN_APPLICATIONS))
    assert sorted(map(tuple, found.collect())) == [(key, "B", 4, 2, Decimal("30.00")) for key in ("B", "a", "b", "c")]


CONTACTS = r"""
    SELECT DISTINCT customer_id, contact FROM (
        SELECT customer_id, unnest([nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), ''),
            CASE WHEN length(digits) >= 10 THEN right(digits, 10) END]) AS contact
        FROM (SELECT *, regexp_replace(regexp_replace(phone_number, '[xX].*', ''), '[^0-9]', '', 'g') AS digits FROM customers))
    WHERE contact IS NOT NULL"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_whole_tables(spark, folder):
    tables_dir = tables_folder(folder)
    groups = groups_of(duckdb_rows(CONTACTS, tables_dir)[1])
    per_group = {}
    customers = {key for key, in duckdb_rows("SELECT DISTINCT customer_id FROM customers", tables_dir)[1]}
    for member, group in groups.items():
        if member in customers:
            per_group.setdefault(group, []).append(member)
    expected = {member: (min(members), len(members)) for members in per_group.values() if len(members) > 1 for member in members}
    found = analytics.connected_borrowers(spark, tables_dir).collect()
    assert {row.customer_id: (row.group_id, row.group_customers) for row in found} == expected
    assert len(found) == len(expected)
