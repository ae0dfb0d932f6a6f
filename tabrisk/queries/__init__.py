"""Named queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that also write reports or models accept an ``output_dir``, which defaults to a new folder
in shared storage. Where a query can be expressed in SQL, the adjacent ``*_sql`` module provides a
DuckDB equivalent, and the tests check that the results match.
"""
