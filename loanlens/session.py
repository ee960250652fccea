"""Session settings and the shared work folder.

Jobs that write intermediate or output files (sinks, streaming checkpoints,
lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage;
only a local session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "loanlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect (UTC, AQE on)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    the setting gets a fresh private folder, which is then recorded in the
    session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="loanlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/loanlens/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder and return the reloaded frame.

    Used before overwriting a table that the plan also reads, and to keep
    long iterative plans short.  The checkpoint survives executor loss,
    unlike a local checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
