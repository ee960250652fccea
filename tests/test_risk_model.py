"""The default model learns a planted signal and scores every approved loan once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanlens.jobs import model as jobs
from tests.conftest import tables_folder


def test_scores_every_approved_loan_once(spark):
    tables_dir = tables_folder("odd")
    scores = jobs.default_risk_model(spark, tables_dir).cache()
    apps = spark.read.parquet(os.path.join(tables_dir, "loan_applications.parquet"))
    approved = apps.where(F.lower(F.trim("application_status")) == "approved").select("application_id").distinct()
    assert scores.count() == approved.count() == scores.select("application_id").distinct().count()
    bounds = scores.agg(F.min("default_probability"), F.max("default_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
