"""Runnable jobs and reports. Each takes a SparkSession and a folder and returns a DataFrame.

Each ``*_sql`` module reimplements the corresponding module's reports in plain DuckDB SQL. The
tests verify that both implementations return the same rows.
"""
