"""Legacy line binding and bucket rules against plain-Python versions on random dirty input."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from loanlens.functions.columns import customer_rating, delinquency_bucket
from loanlens.sources import legacy_lines

FIELD_CHOICES = ["", "\\N", "N/A", "$12.30", "12.3", "-4", "0", "1O0", "7.125", "  5", "12.", "abc", "é",
                 "2024-01-31", "01/31/2024", "99999999999.99", "Late", "late "]


def py_amount(text):
    if text in ("", "\\N") or not re.fullmatch(r"-?[0-9]+(\.[0-9]{0,2})?", text):
        return None
    value = Decimal(text)
    return value if abs(value) < Decimal("100000000") else None


def py_int(text):
    if text in ("", "\\N") or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -2 ** 31 <= value < 2 ** 31 else None


def py_bind(line_number, line):
    """Expected repayment row of one export line, or 'skip' / 'quarantine'."""
    text = line[:-1] if line.endswith("\r") else line
    if line_number == 1 or text == "":
        return "skip"
    fields = text.split(",")
    if len(fields) != 7:
        return "quarantine"
    text_or_null = [None if f in ("", "\\N") else f for f in fields]
    return (text_or_null[0], text_or_null[1], text_or_null[2], py_amount(fields[3]), py_amount(fields[4]),
            text_or_null[5], py_int(fields[6]))


def test_repayment_binding_matches_python(spark):
    # Made-up export lines with dirty fields, stray carriage returns and wrong field counts.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        n = rng.choice([7, 7, 7, 6, 8])
        line = ",".join(rng.choice(FIELD_CHOICES) for _ in range(n))
        line += rng.choice(["", "", "\r", "\r\r"])
        rows.append(("loan_repayments_202401_x.csv", i + 1, line, dt.datetime(2024, 2, 1)))
    rows.append(("loan_repayments_202401_x.csv", 401, "", dt.datetime(2024, 2, 1)))
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line string, arrived_at timestamp")
    split = legacy_lines.table_lines(lines, "loan_repayments")
    bound = sorted((tuple(r) for r in legacy_lines.bind(split, "loan_repayments").collect()), key=repr)
    quarantined = sorted(r.line_number for r in legacy_lines.quarantine(split, "loan_repayments").collect())
    expected = [(n, py_bind(n, line)) for _, n, line, _ in rows]
    assert bound == sorted((e for _, e in expected if isinstance(e, tuple)), key=repr)
    assert quarantined == sorted(n for n, e in expected if e == "quarantine")


def test_bucket_and_rating_edges(spark):
    def py_bucket(d):
        if d is None or d < 0 or d == 0:
            return "Current"
        if d <= 29:
            return "1-29 Days"
        if d <= 59:
            return "30-59 Days"
        if d <= 89:
            return "60-89 Days"
        return "90+ Days"

    def py_rating(a):
        if a is None:
            return "Poor"
        return "Excellent" if a == 0 else "Good" if a <= 30 else "Fair" if a <= 90 else "Poor"

    days = [None, -5, -1, 0, 1, 29, 30, 59, 60, 89, 90, 91, 179, 10 ** 6]
    means = [None, -1.0, 0.0, 0.5, 30.0, 30.01, 90.0, 90.5, 1000.0]
    got_b = spark.createDataFrame([(d,) for d in days], "d bigint").select("d", delinquency_bucket("d").alias("b"))
    assert {r.d: r.b for r in got_b.collect()} == {d: py_bucket(d) for d in days}
    got_r = spark.createDataFrame([(m,) for m in means], "m double").select("m", customer_rating("m").alias("r"))
    assert {r.m: r.r for r in got_r.collect()} == {m: py_rating(m) for m in means}
    assert got_r.where(F.col("r").isNull()).count() == 0


def test_percentages_round_half_up(spark):
    from decimal import ROUND_HALF_UP

    from loanlens.functions.columns import exact_percentage, percentage

    # Made-up amounts, including exact ties at the third decimal.
    rng = random.Random(5)
    pairs = [(Decimal(rng.randint(0, 10 ** 7)) / 100, Decimal(rng.randint(1, 10 ** 7)) / 100) for _ in range(300)]
    pairs += [(Decimal("1.00"), Decimal("8.00")), (Decimal("0.01"), Decimal("0.08")), (Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(20,2), d decimal(20,2)")
    got = df.select("n", "d", exact_percentage("n", "d").alias("p")).collect()
    for r in got:
        if r.d == 0:
            assert r.p is None
        else:
            want = float((r.n / r.d * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            assert r.p == want, (r.n, r.d, r.p, want)
    counts = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 0)], "a bigint, b bigint")
    rates = {(r.a, r.b): r.p for r in counts.select("a", "b", percentage("a", "b").alias("p")).collect()}
    assert rates[(23, 160)] == 14.37 and rates[(1, 3)] == 33.33 and rates[(2, 3)] == 66.67
    assert rates[(0, 5)] == 0.0 and rates[(5, 0)] is None
