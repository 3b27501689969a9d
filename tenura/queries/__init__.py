"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new temporary store under `spark.checkpoint.dir` and run any required upstream
phases first. To persist outputs to a custom location, use `tenura.plans` or `tenura.streaming`.

Queries expressible in plain SQL have a reference SQL constant next to them, written in DuckDB's dialect and not
optimized for scale. The tests compare each query's result with its reference SQL.
"""
