"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

A plan connects the dataset's tables to a report, a job or a stream, and writes any intermediate
output to the shared scratch directory. Each ``*_sql`` module holds DuckDB reference queries for
the corresponding plan module, and the tests check that both return the same rows.
"""
