"""The exact profile counts like plain Python, whatever a column holds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loanlens.operators.profile import profile_table


def test_profile_of_every_kind_of_column(spark):
    # Made-up rows: repeated values, nulls, zeros of both signs and means that are not round.
    rows = [("a", 1, Decimal("0.01"), 0.0, dt.date(2024, 1, 1), None), ("A", 1, Decimal("0.02"), -0.0, None, None),
            ("a ", None, Decimal("0.02"), 2.5, dt.date(2024, 1, 1), None), (None, 3, None, None, dt.date(2024, 1, 3), None)]
    frame = spark.createDataFrame(rows, "text string, n int, money decimal(10,2), x double, day date, `odd name` string")
    found = {row.column_name: tuple(row)[1:] for row in profile_table(frame.repartition(3)).collect()}
    assert found == {
        "text": (4, 1, 3, "A", "a ", None), "n": (4, 1, 2, "1", "3", 5 / 3), "money": (4, 1, 2, "0.01", "0.02", 0.05 / 3),
        "x": (4, 1, 2, "0.0", "2.5", 2.5 / 3), "day": (4, 1, 2, "2024-01-01", "2024-01-03", None),
        "odd name": (4, 4, 0, None, None, None)}
    assert [tuple(row)[1:4] for row in profile_table(frame.limit(0)).collect()] == [(0, 0, 0)] * 6
