"""Predefined queries over an archive directory, each a function of ``(spark, data_dir)``.

A plan only composes sources, operators and jobs. Each module has a companion ``*_sql`` module with the
equivalent DuckDB SQL; the test suite compares their results.
"""
