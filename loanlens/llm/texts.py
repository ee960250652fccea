"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Output rows gathered before a batch is handed back to Spark.
ROWS_PER_BATCH = 2_000
#: Texts of a batch that are copied out of it together.
TEXTS_AT_ONCE = 200


def vocabulary_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read; other columns cannot clash with theirs."""
    return docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))


def schema_with_id(docs: DataFrame, columns: str) -> StructType:
    """``doc_id`` with its type in ``docs``, followed by ``columns`` (a DDL string)."""
    rest = StructType.fromDDL(columns)
    return StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *rest.fields])


def byte_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a string column as UTF-8 bytes, null as None, of which only a few are in memory at a time."""
    wide = pa.types.is_large_string(column.type)
    values = column.cast(pa.large_binary() if wide else pa.binary())
    for begin in range(0, len(values), TEXTS_AT_ONCE):
        yield from values.slice(begin, TEXTS_AT_ONCE).to_pylist()


def map_tuples(df: DataFrame, schema: StructType,
               rows_of: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    """Run ``rows_of`` over each partition's batches; it yields one tuple per output row."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in rows_of(batches):
            rows.append(row)
            if len(rows) >= ROWS_PER_BATCH:
                yield _batch(rows, arrow)
                rows = []
        if rows:
            yield _batch(rows, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)]
    return pa.RecordBatch.from_arrays(columns, schema=arrow)


def map_columns(df: DataFrame, schema: StructType,
                columns_of: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    """Like ``map_tuples`` for many small rows: ``columns_of`` yields one array per output column."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in columns_of(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
