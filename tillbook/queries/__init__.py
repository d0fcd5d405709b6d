"""Predefined reports and job runs, each a function that takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables described in ``inputs``. Queries that write data use a new
store in the shared scratch folder. Where SQL can express it, a query ``name`` has a matching
``NAME_SQL`` constant with the equivalent DuckDB SQL; the tests compare their results.
"""
