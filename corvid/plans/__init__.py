"""Named jobs: each binds operators to a folder of Parquet tables.

Every job is a function ``job(spark, root)`` returning a DataFrame, where ``root``
is the folder holding ``<table>.parquet``.  Where a job's result can be stated in
SQL, the SQL sits beside it as a module constant; the tests run it in DuckDB
over the same tables and compare.
"""
