"""Predefined queries over a folder of input tables, all called as ``query(spark, data_dir)``.

They use the settings in ``phreatic.queries.defaults``; for custom settings, use ``phreatic.plans``. Queries that
also write tables take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains simple DuckDB SQL reference implementations of the corresponding queries.
The tests compare the results of the two.
"""
