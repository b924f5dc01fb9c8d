"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory contains the tables in `hourcast.schemas.TABLES`. Queries that run a job write to a new
directory under `spark.checkpoint.dir`; call the job directly to write its output elsewhere.

Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL. The tests compare their results.
"""
