"""Conforming a frame to a target layout before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import strict_date


def conform_schema(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Columns of ``schema`` in its order, bound by name after ``renames``.

    Values are cast to the target types (text dates must be ``yyyy-MM-dd``,
    anything else becomes NULL); target columns missing from ``df`` become
    typed NULLs; extra columns are dropped.
    """
    renamed = df.withColumnsRenamed(renames) if renames else df
    cols = []
    for field in schema.fields:
        if field.name not in renamed.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        source_type = renamed.schema[field.name].dataType
        if isinstance(field.dataType, T.DateType) and isinstance(source_type, T.StringType):
            c = strict_date(c)
        elif isinstance(source_type, T.StringType) and not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return renamed.select(cols)


def normalize_dates(df: DataFrame, columns: list[str], as_text: bool = False) -> DataFrame:
    """Parse the given columns as ``yyyy-MM-dd`` dates (NULL otherwise), optionally back to ISO text."""
    out = df
    for name in columns:
        parsed = strict_date(F.col(name).cast("string"))
        out = out.withColumn(name, F.date_format(parsed, "yyyy-MM-dd") if as_text else parsed)
    return out
