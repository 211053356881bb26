"""Built-in jobs and reports, grouped by domain.

Functions named ``run_*`` are jobs that take explicit data locations. Functions that take
``(spark, data_dir)`` run a job or report over the tables in one directory and return the result.
A ``.sql`` file of the same name holds the DuckDB reference query used by the tests.
"""
