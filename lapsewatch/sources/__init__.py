"""Readers and writers: Parquet tables, sheet exports, workbooks and databases."""
