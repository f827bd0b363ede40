"""The bank's ready-to-run jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A plan combines library components with the bank's parameters. Plans that write data use a new warehouse under
``spark.checkpoint.dir``, so they can run on any data without affecting a real warehouse. Each plan module has a
matching ``*_sql`` module with DuckDB reference queries, which the tests compare the results against.
"""
