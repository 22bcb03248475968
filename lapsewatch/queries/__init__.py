"""Predefined queries over a directory of the standard tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Any files it
writes go to a scratch directory. Where a query can be expressed in SQL, the matching ``*_sql``
module contains the DuckDB equivalent.
"""
