"""Readers and writers: CSV, Parquet, Excel workbooks and JDBC databases."""
