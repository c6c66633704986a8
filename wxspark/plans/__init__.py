"""Ready-to-run jobs over a folder of tables (``<root>/<table>.parquet``).

Each job takes ``(spark, root)`` and returns a DataFrame. Parameters are
keyword arguments with the defaults a scheduled report uses. Where a job's
result can be stated in SQL, the SQL sits beside it as a module constant
(``*_SQL``), written for DuckDB over views named after the tables; tests
compare the job with it.
"""
