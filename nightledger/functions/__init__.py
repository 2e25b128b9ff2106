"""Spark SQL expression builders for timestamps, window functions and parsing daily file text."""
