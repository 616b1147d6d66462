"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that load
tables write them under the session's shared folder (``spark.checkpoint.dir``)
and return what they stored.  Where a job's result can be stated in SQL, the
SQL sits beside it as a module constant (DuckDB dialect, over views named after
the input tables) and the test suite compares the two.
"""
