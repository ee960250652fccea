"""Column profiles: one row per column from one pass over the rows.

The exact profile counts distinct values from the distinct (column, value)
pairs, so rows are not repeated for every column; partial aggregation removes
most repeats before the shuffle.  The approximate profile uses HyperLogLog++
sketches instead and shuffles only those, so it suits the largest tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _mean(column: Column, kind: T.DataType) -> Column:
    """The exact sum over the count, as a double; null for columns that aren't numbers."""
    if not isinstance(kind, NUMERIC):
        return F.lit(None).cast("double")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.avg(column)
    exact = column if isinstance(kind, T.DecimalType) else column.cast("decimal(20,0)")
    return F.try_divide(F.sum(exact).cast("double"), F.count(column).cast("double"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """``place`` and number of different non-null values of every column of ``df``, if it has any.

    Values of one column are different exactly when their text is: a number's
    text is written in full, and -0.0 counts as 0.0.
    """
    def text(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        return (value + 0.0 if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else value).cast("string")

    pairs = df.select(F.posexplode(F.array(*map(text, df.schema.fields))).alias("place", "value"))
    return pairs.where("value is not null").distinct().groupBy("place").agg(F.count(F.lit(1)).alias("distinct"))


def profile_table(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls, distinct values, min, max and mean (numeric only) per column."""
    name = "distinct_estimate" if approximate else "distinct_count"
    aggs, rows = [F.count(F.lit(1)).alias("_rows")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.min(c).cast("string").alias(f"_lo{i}"),
                 F.max(c).cast("string").alias(f"_hi{i}"), _mean(c, field.dataType).alias(f"_m{i}")]
        if approximate:
            aggs.append(F.approx_count_distinct(c, rsd).cast("double").alias(f"_d{i}"))
        rows.append(F.struct(
            F.lit(i).alias("place"), F.lit(field.name).alias("column_name"), F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("null_count"), (F.col(f"_d{i}") if approximate else F.lit(None)).alias(name),
            F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"), F.col(f"_m{i}").alias("mean")))
    found = df.agg(*aggs).select(F.inline(F.array(*rows)))
    if not approximate:
        found = found.drop(name).join(distinct_counts(df), "place", "left").withColumn(
            name, F.coalesce("distinct", F.lit(0)).cast("bigint"))
    return found.select("column_name", "row_count", "null_count", name, "min_value", "max_value", "mean")
