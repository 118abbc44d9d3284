"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Keyword arguments default to the 2024
dataset. Queries that write output accept an `output_dir`; if it is omitted, they write to a scratch
directory that exists for the lifetime of the application.
"""
