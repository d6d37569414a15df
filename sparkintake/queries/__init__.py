"""Predefined queries over an export of the intake tables.

Each query takes a SparkSession and the export folder and returns a DataFrame. The export is never modified: any output
is written to a new scratch folder. Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the
tests use as the reference implementation.
"""
