"""Named queries over a directory of standard tables, each a function of ``(spark, data_dir)``.

Queries that run a job publish to a new scratch directory, then read back and return the output.
The ``*_sql`` modules define equivalent DuckDB SQL queries as an independent cross-check.
"""
