"""Predefined jobs over a directory of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take an ``output_dir``. Rerunning with the same directory overwrites or resumes the previous
run; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
