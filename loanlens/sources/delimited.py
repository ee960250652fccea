"""Raw export files on disk, read into the export-lines form.

The older system writes monthly bare CSV files.  Reading each file whole
gives exact line numbers (needed to skip the header and to report
quarantined lines) without any ordering assumption across splits; monthly
exports are moderate files, so one task per file parallelizes across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """One row per text line of every export file under ``path``.

    Columns ``file_name``, ``line_number`` (from 1), ``line`` and
    ``arrived_at`` (the file's modification time).  Lines are split on
    ``\\n``; a trailing carriage return stays on the line, as in the lines
    table, and the empty piece after a final newline is kept as an empty
    line, which the loads skip.
    """
    files = (spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path)
             .select("value", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("arrived_at")))
    lines = files.select("file_name", "arrived_at", F.posexplode(F.split("value", "\n")).alias("_pos", "line"))
    return lines.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_number"), "line", "arrived_at")
