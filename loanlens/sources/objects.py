"""Listing stored files as metadata rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_objects(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """One row per stored file under ``path``: ``path``, ``name``, ``length``, ``modificationTime``.

    Uses the ``binaryFile`` source but never reads file contents; ``name`` is
    the file name without folder or extension.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    name = F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1)
    return files.select("path", name.alias("name"), "length", "modificationTime")
