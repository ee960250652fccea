"""loanlens: consumer-lending analytics on Spark.

Scores customers on borrowing and repayment behaviour, reports delinquency by
product, loads legacy and current CSV exports, profiles and checks the tables,
generates reproducible synthetic portfolios and renders one text form per
application.  Every job is a DataFrame plan that Spark optimizes and runs.

Layout:

* ``schemas``    - the typed and legacy table layouts and the value lists.
* ``sources``    - table scans, CSV parsing, catalog and file sinks.
* ``functions``  - column expressions (buckets, ratings, money text, draws).
* ``operators``  - reusable DataFrame operators (joins, shares, top-k, checks).
* ``plans``      - the analyses, each a function of input DataFrames.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
* ``jobs``       - runnable jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
