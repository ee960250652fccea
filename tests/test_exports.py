"""Quoted CSV: parsing whole export files and writing/reading round trips."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens.jobs import exports
from loanlens.schemas import LOAN_APPLICATIONS
from tests.conftest import tables_folder


def _text_key(row):
    return tuple("" if v is None else str(v) for v in row)


def _python_parse(body: str) -> list[tuple]:
    """Brute-force reading of one export file with Python's csv module."""
    rows = list(csv.reader(io.StringIO(body, newline="")))
    out = []
    for rec in rows[1:]:
        if not rec:
            continue
        vals = []
        for f, v in zip(LOAN_APPLICATIONS.fields, rec):
            if v == "":
                vals.append(None)
            elif f.dataType.simpleString() == "date":
                vals.append(dt.date.fromisoformat(v))
            elif f.dataType.simpleString().startswith("decimal"):
                vals.append(decimal.Decimal(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_export_files_parse_like_python_csv(spark, folder):
    tables_dir = tables_folder(folder)
    expected = []
    for body in pq.read_table(os.path.join(tables_dir, "application_export_files.parquet")).column("body").to_pylist():
        expected += _python_parse(body)
    got = [tuple(r) for r in exports.load_application_exports(spark, tables_dir).collect()]
    assert sorted(got, key=_text_key) == sorted(expected, key=_text_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_is_exact(spark, folder):
    tables_dir = tables_folder(folder)
    back = exports.export_applications_csv(spark, tables_dir)
    original = spark.read.parquet(os.path.join(tables_dir, "loan_applications.parquet"))
    original = original.select([F.col(f.name).cast(f.dataType) for f in LOAN_APPLICATIONS.fields])
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
