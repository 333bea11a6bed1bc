"""Predefined queries over a dataset folder (see :mod:`footfall.sources.dataset`).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is never modified: queries that run
a job write to a scratch folder and return that output, and streaming jobs run in backlog mode.

For a module ``x``, ``x_sql`` defines the equivalent DuckDB SQL in uppercase constants named after the queries.
"""
