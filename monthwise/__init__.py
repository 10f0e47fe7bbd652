"""monthwise: monthly trend analytics for police incident and disease case records on Spark.

The package is a library of functions from DataFrames to DataFrames:

* ``functions``  - column expressions (month keys, labels, text tidying, bands, rounding)
* ``operators``  - reusable DataFrame operators (filters, pair counting joins, monthly
  aggregation, lag windows, calendar grids, pivots, ranking, deduplication)
* ``sources``    - table scans with schema checks, JDBC reads, ingest writers, series export
* ``plans``      - the analyses themselves, plus ``plans.jobs`` which runs each of them
  from a folder of Parquet tables
* ``streaming``  - Structured Streaming versions of the incremental counts

Nothing here collects data to the Spark driver; every result is a lazy DataFrame.
"""

__version__ = "0.1.0"
