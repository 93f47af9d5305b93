"""Readers for the input tables: Parquet, CSV exports and spreadsheet workbooks."""
