"""Intermediate results of operators that run in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Unlike a checkpoint, the written table has sizes that the optimizer can
    use, which iterative jobs need: estimates would otherwise multiply with
    every join of every round.
    """
    return _write(df, new_work_path(df.sparkSession, name))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    Spark does so when the driver collects garbage.  A driver with little to
    do may not for hours, while the files of every step pile up.
    """
    spark._jvm.System.gc()


class ScratchTables:
    """Stored tables that are deleted at the end of a ``with`` block, or earlier by ``drop``."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_path(self._spark, name)
        table = _write(df, path)
        self._written.append((table, path))
        return table

    def drop(self, table: DataFrame | None) -> None:
        """Delete the files of a table that this object has stored."""
        for entry in [entry for entry in self._written if entry[0] is table]:
            self._written.remove(entry)
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(entry[1])
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *failure) -> None:
        for table, _ in list(self._written):
            self.drop(table)
