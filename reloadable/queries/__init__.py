"""Predefined queries that run the library's jobs and audits on a directory of order datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use their own
scratch schema and read their results back from it, so they never modify a production table.

Where a result can be expressed in SQL, the query has a matching ``<QUERY>_SQL`` statement, written
in DuckDB's dialect against views named after the datasets. The tests check that the results match.
"""
