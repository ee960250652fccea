"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], parts: int = 3) -> DataFrame:
    """One document per text, numbered from 0, with odd values in the other columns."""
    rows = [(number, text, None if number % 7 == 3 else "en", None if number % 5 == 4 else f"src{number % 3}",
             None if text is None else len(text)) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(parts)


def stored_texts(spark: SparkSession, tables_dir: str) -> list[tuple[int, str | None]]:
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    return [(row.doc_id, row.text) for row in rows]
