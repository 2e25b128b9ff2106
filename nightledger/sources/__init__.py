"""Readers for the inbox and the bank: Parquet tables, daily files, workbooks and JDBC."""
