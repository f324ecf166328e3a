"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

A plan composes sources, operators and jobs and returns one DataFrame. Plans that persist data
write to a new directory under ``spark.checkpoint.dir``. Where a plan can be expressed in plain
SQL, an accompanying ``*_SQL`` constant holds the equivalent DuckDB query, which the tests use as
the reference result.
"""
