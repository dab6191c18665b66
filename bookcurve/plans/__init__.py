"""Whole jobs: each takes (spark, data_dir) and returns the job's result DataFrame.

``data_dir`` is the folder holding the input tables (see ``sources.tables``).
Where a result can be stated in SQL, the SQL sits beside the job as a
``*_SQL`` constant over views named after the input tables; the tests run it
on DuckDB and compare.
"""
