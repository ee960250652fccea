"""Mirroring, registration and reset behave as full, repeatable replacements."""

from __future__ import annotations

import os

from loanlens.jobs import migration
from loanlens.sources import catalog, tables
from tests.conftest import data_root, tables_folder


def test_mirror_replaces_stale_files(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    source = tables.repayments(spark, tables_dir)
    target = str(tmp_path)
    # A larger earlier run leaves more files behind than the next run writes.
    migration.mirror_table(source.unionAll(source).repartition(6), target, "loan_repayments")
    path = migration.mirror_table(source.coalesce(1), target, "loan_repayments")
    copied = spark.read.parquet(path)
    assert copied.schema == source.schema
    assert copied.exceptAll(source).count() == 0 and source.exceptAll(copied).count() == 0


def test_register_twice_gives_same_counts(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    first = sorted(migration.register_external_tables(spark, tables_dir).collect())
    second = sorted(migration.register_external_tables(spark, tables_dir).collect())
    assert first == second
    names = [t.name for t in spark.catalog.listTables("lending") if t.name.endswith("_external")]
    assert sorted(names) == sorted(set(names))


def test_reset_tables_leaves_them_empty(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    migration.reset_tables(spark, tables_dir)
    cols = migration.reset_tables(spark, tables_dir).collect()
    assert len(cols) == 8 + 12 + 7 + 4
    for name in ["customers", "loan_applications", "loan_repayments", "marketing_costs"]:
        assert spark.table(f"lending.{name}").count() == 0


def test_widened_copy_keeps_every_row(spark):
    tables_dir = tables_folder("odd")
    copied = migration.copy_typed_tables(spark, tables_dir)
    source = tables.repayments(spark, tables_dir)
    assert dict(copied.dtypes)["amount_due"] == "decimal(38,9)"
    narrowed = copied.select([copied[c].cast(t) for c, t in source.dtypes])
    assert narrowed.exceptAll(source).count() == 0 and source.exceptAll(narrowed).count() == 0


def test_table_and_parquet_sinks_overwrite(spark, tmp_path):
    from loanlens.sources import catalog

    tables_dir = os.path.join(data_root(), "sf0.001")
    source = tables.applications(spark, tables_dir)
    for _ in range(2):
        catalog.write_table(source, "sink_test.applications")
    back = spark.table("sink_test.applications")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    path = str(tmp_path / "parquet")
    catalog.write_parquet(source.unionAll(source), path)
    catalog.write_parquet(source, path)
    back = spark.read.parquet(path)
    assert back.count() == source.count() and back.exceptAll(source).count() == 0


def test_typed_copy_creates_its_database_and_is_managed(spark):
    from loanlens.sources import catalog

    spark.sql("DROP DATABASE IF EXISTS fresh_copies CASCADE")
    rows = spark.range(3)
    for _ in range(2):
        assert catalog.copy_typed_table(rows, "fresh_copies.numbers", rows.schema).count() == 3
    assert spark.catalog.getTable("fresh_copies.numbers").tableType == "MANAGED"


def test_table_location_does_not_depend_on_the_application(spark):
    location = catalog.table_location(spark, "lending.delinquency_results")
    assert spark.sparkContext.applicationId not in location
    assert location.endswith("/lending/delinquency_results")
