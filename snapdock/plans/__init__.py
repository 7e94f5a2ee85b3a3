"""End-to-end jobs. Each takes a SparkSession and the directory of stored tables, and returns a DataFrame.

Jobs that write also take a ``warehouse``, which defaults to an empty warehouse in the shared directory.
The ``.sql`` files next to the jobs contain equivalent DuckDB queries, and the tests compare the results.
"""
