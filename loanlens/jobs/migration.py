"""Catalog and migration jobs: reset, mirror, register and widen tables.

Mirrored tables keep their files one folder below the registered location
(``<target>/<table>/<table>/``), so registration reads nested folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.session import work_root
from loanlens.sources import catalog, tables

DATABASE = "lending"
CORE_TABLES = ["customers", "loan_applications", "loan_repayments"]
WIDE_REPAYMENTS_TABLE = f"{DATABASE}.loan_repayments_wide"


def reset_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the database, drop and recreate the four typed tables empty, list their columns.

    ``tables_dir`` is read only to confirm the source layouts bind to the
    typed schemas by name.
    """
    catalog.ensure_database(spark, DATABASE)
    names = []
    for name, schema in schemas.TYPED_TABLES.items():
        tables.read_table(spark, tables_dir, name).limit(0).collect()
        table = f"{DATABASE}.{name}"
        catalog.create_empty_table(spark, table, schema)
        names.append(table)
    spark.sql(f"SHOW TABLES IN {DATABASE}").collect()
    return catalog.list_columns(spark, names)


def migration_target(spark: SparkSession) -> str:
    """The folder tables are mirrored into, under the shared work folder."""
    return f"{work_root(spark)}/migration"


def mirror_table(df: DataFrame, target: str, name: str) -> str:
    """Overwrite ``<target>/<name>/<name>`` with the rows of ``df``.

    Overwrite mode clears the folder first, so files of an earlier, larger
    run cannot survive.
    """
    path = f"{target.rstrip('/')}/{name}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def migrate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the three core tables and compare source and copied row counts."""
    target = migration_target(spark)
    rows = []
    for name in CORE_TABLES:
        source = tables.read_table(spark, tables_dir, name)
        path = mirror_table(source, target, name)
        copied = spark.read.parquet(path)
        rows.append(source.agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
            copied.agg(F.count(F.lit(1)).alias("copied_rows")))
            .select(F.lit(name).alias("table_name"), "source_rows", "copied_rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def register_external_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the core tables, then register a catalog table over each mirrored folder."""
    target = migration_target(spark)
    catalog.ensure_database(spark, DATABASE)
    counts = []
    for name in CORE_TABLES:
        mirror_table(tables.read_table(spark, tables_dir, name), target, name)
        registered = catalog.external_table(spark, f"{DATABASE}.{name}_external", f"{target}/{name}")
        counts.append(registered.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def widened(schema: T.StructType) -> T.StructType:
    """The schema with money widened to ``decimal(38,9)`` and whole numbers to ``bigint``."""
    fields = []
    for f in schema.fields:
        dtype = f.dataType
        if isinstance(dtype, T.DecimalType):
            dtype = schemas.WIDE_MONEY
        elif isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
            dtype = T.LongType()
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def copy_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the repayments into a new table with widened money, inserting every row."""
    source = tables.repayments(spark, tables_dir)
    return catalog.copy_typed_table(source, WIDE_REPAYMENTS_TABLE, widened(source.schema))
