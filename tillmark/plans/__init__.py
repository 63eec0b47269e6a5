"""Predefined queries over a directory of tables.

Each query takes a Spark session and the directory, runs a job or an operator with the default settings in
``inputs``, and returns the result. Job output is written to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
