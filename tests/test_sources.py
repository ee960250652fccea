"""Raw file ingestion, CSV load-and-replace and schema conforming."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.jobs import legacy
from loanlens.operators.conform import conform_schema, normalize_dates
from loanlens.sources.delimited import read_export_files


def test_ingest_raw_legacy_files(spark, tmp_path):
    # Made-up export files: CRLF endings, a comma inside a name, \\N, an unparsable amount.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "customers_202401_a.csv").write_bytes(
        b"customer_id,first_name,last_name,date_of_birth,email,phone,registration_date,life_event\r\n"
        b"c1,Ada,Stone,1980-01-02,a@x.test,555,2024-01-05,\\N\r\n"
        b"c2,Bo,Reed, Jr.,1990-03-04,b@x.test,556,2024-01-06,Marriage\r\n")
    (folder / "loan_repayments_202401_a.csv").write_bytes(
        b"repayment_id,loan_id,repayment_date,amount_due,amount_paid,payment_status,days_past_due\n"
        b"r1,a1,2024-01-10,100.00,N/A,Late,5\n"
        b"r2,a1,2024-02-09,100.00,100.00,Paid,0\n\n")
    (folder / "loan_applications_202401_a.csv").write_bytes(
        b"application_id,customer_id,application_date,product_type,loan_amount,application_status,"
        b"application_channel,marketing_cost,approval_date,disbursement_date\n")
    lines = read_export_files(spark, str(folder))
    assert lines.where(F.col("file_name") == "customers_202401_a.csv").count() == 4
    counts = {r.table_name: (r.loaded_rows, r.quarantined_lines) for r in legacy.ingest_legacy_files(spark, str(folder), "raw_test").collect()}
    assert counts == {"customers": (1, 1), "loan_applications": (0, 0), "loan_repayments": (2, 0)}
    c1 = spark.table("raw_test.customers").first()
    assert (c1.customer_id, c1.life_event, c1.date_of_birth) == ("c1", None, "1980-01-02")
    paid = {r.repayment_id: r.amount_paid for r in spark.table("raw_test.loan_repayments").collect()}
    assert paid == {"r1": None, "r2": decimal.Decimal("100.00")}


def test_conform_legacy_layout_by_name(spark):
    # Made-up legacy customer row with text dates.
    legacy_row = spark.createDataFrame(
        [("c1", "Ada", "Stone", "01/02/1980", "a@x.test", "555", "2024-01-05", "Retirement", "extra")],
        "customer_id string, first_name string, last_name string, date_of_birth string, email string, "
        "phone string, registration_date string, life_event string, unused string")
    out = conform_schema(legacy_row, schemas.CUSTOMERS, {"phone": "phone_number", "registration_date": "creation_date"})
    assert out.columns == [f.name for f in schemas.CUSTOMERS.fields]
    r = out.first()
    assert r.date_of_birth is None and r.creation_date == dt.date(2024, 1, 5) and r.phone_number == "555"
    apps = conform_schema(spark.createDataFrame([("a1", "12.5")], "application_id string, loan_amount string"),
                          schemas.LOAN_APPLICATIONS)
    first = apps.first()
    assert first.loan_amount == decimal.Decimal("12.50") and first.sub_product is None
    dates = normalize_dates(spark.createDataFrame([("2024-02-30",), ("2024-02-03",), (None,)], "d string"), ["d"], True)
    assert [r.d for r in dates.collect()] == [None, "2024-02-03", None]


def test_command_line_writes_output(spark, tmp_path):
    import os

    from loanlens.__main__ import main
    from tests.conftest import data_root

    out = str(tmp_path / "funnel")
    assert main(["approval_funnel", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 8
