"""Built-in jobs that run on a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist tables use their own lakehouse under ``spark.checkpoint.dir`` and never write to the input
dataset. Each module has a companion ``<module>_sql`` module with equivalent DuckDB queries for the tests.
"""
