"""Runnable jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per lending table
(``customers.parquet``, ``loan_applications.parquet``, ...).  Jobs that write
tables or files put them under the shared work folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
