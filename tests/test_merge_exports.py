"""Merging export files into the applications table: what changes, what stays, and what a failure leaves."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loanlens.jobs import exports
from loanlens.schemas import LOAN_APPLICATIONS
from loanlens.sources import tables, versions
from tests.conftest import tables_folder
from tests.test_exports import _python_parse

HEADER = [field.name for field in LOAN_APPLICATIONS.fields]


def made_up_file(*records: tuple[str, str, str]) -> str:
    """An export file of invented applications: id, amount and description."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(HEADER)
    for key, amount, description in records:
        writer.writerow([key, "c1", "2024-01-02", "Auto Loan", "", amount, description, "Approved", "", "", "", "50.00"])
    return out.getvalue()


def export_files(spark, *files):
    rows = [(name, dt.datetime(2024, 5, day), body) for name, day, body in files]
    return spark.createDataFrame(rows, "file_name string, exported_at timestamp, body string")


def contents(df):
    return Counter((row.application_id, str(row.loan_amount), row.description) for row in df.collect())


@pytest.fixture
def table(spark):
    name = "lending.merge_exports_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    # Two copies of a1 and of a2, one row without an identifier, and an identifier with a space.
    start = made_up_file(("a1", "1.00", "old"), ("a1", "1.00", "old"), ("a2", "2.00", "stays"), ("a2", "2.00", "stays"),
                         ("", "3.00", "no id"), ("a3 ", "4.00", "spaced"))
    versions.publish(exports.quoted_csv.parse_export_files(export_files(spark, ("start", 1, start))), name)
    return name


FILES = [("b.csv", 3, made_up_file(("a1", "10.00", "first"), ("a1", "11.00", ""), ("a3", "12.00", "new"), ("", "9.00", "dropped"))),
         ("a.csv", 3, made_up_file(("a1", "20.00", "smaller name"))),
         ("z.csv", 2, made_up_file(("a1", "30.00", "earlier"), ("a4", "31.00", "new, too")))]
MERGED = Counter({("a1", "11.00", None): 1, ("a2", "2.00", "stays"): 2, (None, "3.00", "no id"): 1, ("a3 ", "4.00", "spaced"): 1,
                  ("a3", "12.00", "new"): 1, ("a4", "31.00", "new, too"): 1})


def test_latest_record_replaces_all_rows_of_its_id(spark, table):
    assert contents(exports.merge_export_files(export_files(spark, *FILES), table)) == MERGED
    assert contents(exports.merge_export_files(export_files(spark, *FILES), table)) == MERGED


def test_batches_in_export_order_give_the_same_table(spark, table):
    for file in sorted(FILES, key=lambda file: (file[1], file[0])):
        exports.merge_export_files(export_files(spark, file), table)
    assert contents(spark.table(table)) == MERGED


def test_a_malformed_file_leaves_the_table_as_it_was(spark, table):
    before = contents(spark.table(table))
    # Made-up damage: the last record lost its end.
    broken = ("c.csv", 4, made_up_file(("a1", "1.00", "x")) + "a9,c1,2024-01-02")
    with pytest.raises(Exception):
        exports.merge_export_files(export_files(spark, *FILES, broken), table)
    assert contents(spark.table(table)) == before
    assert contents(exports.merge_export_files(export_files(spark, *FILES), table)) == MERGED


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables_merge_like_plain_python(spark, folder):
    tables_dir = tables_folder(folder)
    records = {}
    files = pq.read_table(os.path.join(tables_dir, "application_export_files.parquet")).to_pylist()
    for file in sorted(files, key=lambda file: (file["exported_at"], file["file_name"])):
        records.update({row[0]: row for row in _python_parse(file["body"]) if row[0] is not None})
    given = [tuple(row) for row in tables.applications(spark, tables_dir).collect()]
    expected = Counter([row for row in given if row[0] not in records] + list(records.values()))
    for _ in range(2):
        assert Counter(tuple(row) for row in exports.merge_application_exports(spark, tables_dir).collect()) == expected
