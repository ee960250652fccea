"""The lasting log of legacy repayment records and the versions read from it; all lines are made up."""

from __future__ import annotations

import datetime as dt
import itertools

from loanlens.jobs import legacy

LINES = [  # (file, line number, day of arrival, line)
    ("loan_repayments_202401_a.csv", 1, 1, "repayment_id,loan_id,repayment_date,amount_due,amount_paid,payment_status,days_past_due"),
    ("loan_repayments_202401_a.csv", 2, 1, "r1,L1,2024-01-05,10,0,Late,5"),
    ("loan_repayments_202401_a.csv", 3, 1, "r2,L1,2024-01-05,10,0"),
    ("loan_repayments_202402_b.csv", 2, 2, "r1,L1,2024-01-05,10.00,10,Paid,5\r"),
    ("loan_repayments_202402_b.csv", 3, 2, "\\N,L1,2024-01-05,10,10,Paid,5"),
    ("loan_repayments_202403_c.csv", 2, 3, "r1,L1,2024-01-05,10,10.0,Paid,5"),
    ("loan_repayments_202403_c.csv", 3, 3, "r3,L1,,10,n/a,Paid,"),
    ("loan_repayments_202401_a.csv", 2, 4, "r1,L1,2024-01-05,10,0,Late,5"),
]
SCHEMA = "file_name string, line_number bigint, arrived_at timestamp, line string"


def day(number):
    return dt.datetime(2024, 3, number)


def test_any_batches_in_any_order_give_the_same_history(spark):
    batches = [[(*row[:2], day(row[2]), row[3]) for row in part] for part in (LINES[:3], LINES[3:5], LINES[5:])]
    expected = [("r1", 1, 0, day(1), day(2)), ("r1", 2, 10, day(2), day(4)), ("r1", 3, 0, day(4), None),
                ("r3", 1, None, day(3), None)]
    for number, order in enumerate(list(itertools.permutations(range(3)))[::2]):
        tables = f"history_test.log{number}", f"history_test.unread{number}"
        for part in (*order, order[0]):
            found = legacy.log_repayment_lines(spark, spark.createDataFrame(batches[part], SCHEMA), *tables)
        rows = [(row.repayment_id, row.version, row.amount_paid, row.valid_from, row.valid_to) for row in found.collect()]
        assert sorted(rows, key=lambda row: row[:2]) == expected
        assert spark.table(tables[0]).count() == 5
        assert [row.line for row in spark.table(tables[1]).collect()] == ["r2,L1,2024-01-05,10,0"]


def test_a_second_call_adds_nothing(spark, sf0001):
    first = legacy.legacy_repayment_history(spark, sf0001).count()
    held = spark.table(legacy.REPAYMENT_LOG)
    files = set(held.inputFiles())
    rows = held.count()
    assert legacy.legacy_repayment_history(spark, sf0001).count() == first
    again = spark.table(legacy.REPAYMENT_LOG)
    assert again.count() == rows and files <= set(again.inputFiles())
