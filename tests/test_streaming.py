"""Streaming jobs: resuming after a stop and replaying a batch give the batch result."""

from __future__ import annotations

import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.jobs import analytics, exports, legacy, streams
from loanlens.plans.reference import reference_sql
from loanlens.sources import tables
from loanlens.streaming import legacy as legacy_streams
from loanlens.streaming.runner import state_folder
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root, tables_folder

FOLDER = "odd"


def _land(table, landing, parts, sort_by=None):
    """Split a table into ``parts`` files in arrival order (test input staging)."""
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _staged(tmp_path, name, parts, sort_by=None, folder=FOLDER):
    """Stage files in a holding folder; return (landing folder, files to move in later)."""
    tables_dir = tables_folder(folder)
    table = pq.read_table(tables.table_path(tables_dir, name))
    if "arrived_at" in table.column_names:
        table = table.set_column(table.column_names.index("arrived_at"), "arrived_at",
                                 pc.cast(table["arrived_at"], "timestamp[us]"))
    if "exported_at" in table.column_names:
        table = table.set_column(table.column_names.index("exported_at"), "exported_at",
                                 pc.cast(table["exported_at"], "timestamp[us]"))
    hold = str(tmp_path / "hold")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    return landing, _land(table, hold, parts, sort_by)


def _move(files, landing):
    for f in files:
        os.rename(f, os.path.join(landing, os.path.basename(f)))


def _replay_last_batch(state_root):
    """Forget the last commit so the next start re-runs that batch."""
    commits = sorted(glob.glob(os.path.join(state_root, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same(df, expected_sql, tables_dir):
    cols, rows = duckdb_rows(reference_sql(expected_sql), tables_dir)
    assert_same_rows(df.collect(), df.columns, rows, cols)


def test_monthly_collections_out_of_order_replay_and_redelivery(spark, tmp_path):
    tables_dir = tables_folder(FOLDER)
    landing, files = _staged(tmp_path, "legacy_export_lines", 5, sort_by="arrived_at")
    state = str(tmp_path / "state")

    def run():
        stream = tables.stream_parquet(spark, landing, schemas.LEGACY_EXPORT_LINES, max_files_per_trigger=1)
        return legacy_streams.run_monthly_collections(spark, stream, "lending_legacy.monthly_test", state)

    spark.sql("CREATE DATABASE IF NOT EXISTS lending_legacy")
    _move(files[3:], landing)
    run()
    _move(files[:3], landing)
    run()
    _replay_last_batch(state)
    _same(run(), "streaming_monthly_collections", tables_dir)
    pq.write_table(pq.read_table(os.path.join(landing, os.path.basename(files[1]))),
                   os.path.join(landing, "redelivered.parquet"))
    _same(run(), "streaming_monthly_collections", tables_dir)


def test_export_load_resume_and_no_double_load(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.1")
    landing, files = _staged(tmp_path, "application_export_files", 4, sort_by="exported_at", folder="sf0.1")
    state = str(tmp_path / "state")

    def run():
        stream = tables.stream_parquet(spark, landing, schemas.APPLICATION_EXPORT_FILES, max_files_per_trigger=1)
        return legacy_streams.run_export_load(spark, stream, "lending.load_test", state)

    _move(files[:1], landing)
    run()
    _move(files[1:], landing)
    run()
    _replay_last_batch(state)
    got = run()
    expected = exports.load_application_exports(spark, tables_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # A file loaded before and delivered again is skipped.
    pq.write_table(pq.read_table(os.path.join(landing, os.path.basename(files[0]))),
                   os.path.join(landing, "again.parquet"))
    got = run()
    assert got.count() == expected.count()


@pytest.mark.parametrize("job", ["streaming_delinquency_rates", "incremental_repayment_load"])
def test_registered_stream_jobs_match_batch(spark, job):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = getattr(streams, job)(spark, tables_dir)
    batch = {"streaming_delinquency_rates": analytics.delinquency_rates,
             "incremental_repayment_load": legacy.load_legacy_repayments}[job](spark, tables_dir)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_monthly_deadline_ignores_the_session_time_zone(spark):
    lines = tables.legacy_export_lines(spark, tables_folder(FOLDER))
    # Made-up arrival: five hours after the deadline of January 2024 in UTC, before it in Los Angeles.
    lines = lines.withColumn("arrived_at", F.timestamp_seconds(F.lit(1_709_269_200)))
    before, earliest = spark.conf.get("spark.sql.session.timeZone"), {}
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            earliest[zone] = legacy_streams.on_time_records(lines).agg(F.date_format(F.min("_due"), "yyyy-MM")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert earliest == {"UTC": "2024-02", "America/Los_Angeles": "2024-02"}


BATCH_JOBS = {"streaming_delinquency_rates": ("loan_repayments", analytics.delinquency_rates),
              "streaming_monthly_collections": ("legacy_export_lines", None),
              "incremental_repayment_load": ("legacy_export_lines", legacy.load_legacy_repayments),
              "incremental_export_load": ("application_export_files", exports.load_application_exports)}


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_a_second_call_takes_in_only_new_files(spark, tmp_path, job):
    """The job of a folder is called, gets new files, is called again, and once more with nothing new."""
    name, batch_job = BATCH_JOBS[job]
    source = tables_folder("sf0.1" if name == "application_export_files" else "odd")
    for other in ("customers", "loan_applications"):
        os.symlink(f"{source}/{other}.parquet", tmp_path / f"{other}.parquet")
    landing, files = _staged(tmp_path, name, 3, folder=os.path.basename(source))
    os.rename(landing, tables.table_path(str(tmp_path), name))
    landing = tables.table_path(str(tmp_path), name)
    run = getattr(streams, job)

    def read_files():
        """Input files per finished batch, from the checkpoint's source log."""
        state = state_folder(spark, {"incremental_repayment_load": "repayment_load", "incremental_export_load": "export_load"}
                             .get(job, job.removeprefix("streaming_")), landing)
        logs = [path for path in glob.glob(f"{state}/checkpoint/sources/0/[0-9]*") if not path.endswith(".compact")]
        return [open(path).read().count('"path"') for path in sorted(logs, key=lambda path: int(os.path.basename(path)))]

    _move(files[:1], landing)
    first = run(spark, str(tmp_path)).count()
    assert read_files() == [1]
    _move(files[1:], landing)
    whole = run(spark, str(tmp_path)).collect()
    assert read_files() == [1, 2]
    again = run(spark, str(tmp_path))
    assert read_files() == [1, 2] and first > 0
    assert sorted(map(str, again.collect())) == sorted(map(str, whole))
    if batch_job:
        assert sorted(map(str, batch_job(spark, str(tmp_path)).collect())) == sorted(map(str, whole))
    else:
        _same(again, job, str(source))
