"""Starting and finishing streaming queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlens.session import work_root
from loanlens.sources.catalog import drop_table, ensure_database


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its progress over the Parquet dataset ``source``: the same folder on every call.

    A folder grows by new files, which a later call picks up.  A single file
    can only be replaced, so another size or date of it is another source.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    status = files.getFileStatus(path)
    identity = status.getPath().toString()
    if status.isFile():
        identity += f":{status.getLen()}:{status.getModificationTime()}"
    return f"{work_root(spark)}/loanlens/streams/{job}/{hashlib.sha256(identity.encode()).hexdigest()[:24]}"


def table_over_batches(spark: SparkSession, table: str, root: str, schema: T.StructType) -> DataFrame:
    """``table`` as the catalog's view of all batch folders under ``root``."""
    ensure_database(spark, table.split(".")[0])
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    drop_table(spark, table)
    spark.catalog.createTable(table, path=root, source="parquet", schema=schema, recursiveFileLookup="true")
    return spark.table(table)


def start(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink with its checkpoint folder.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running on a processing-time trigger.
    """
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process all available input, then stop."""
    query = start(stream, sink, checkpoint, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folders(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of all batch folders under ``root`` (optionally only batches before ``before``)."""
    from loanlens.sources.tables import path_exists

    if not path_exists(spark, root):
        return None
    df = spark.read.parquet(root)
    return df if before is None else df.where(df["batch_id"] < before)


def latest_batch_before(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The greatest ``batch_id=<n>`` folder under ``root``, with ``n < before`` if given, from a listing."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    ids = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            value = name.split("=", 1)[1]
            if value.isdigit() and (before is None or int(value) < before):
                ids.append(int(value))
    return max(ids) if ids else None
