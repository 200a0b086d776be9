"""Runnable queries and jobs: each ``run_*`` takes (spark, folder) and reads
the tables stored in that folder as ``<name>.parquet``.

SQL constants beside a query state its result in DuckDB over the
same tables registered as views; tests compare the two.
"""
