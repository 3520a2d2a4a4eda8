"""Readers for Parquet tables and raw delimited text, and the output writers."""

from tallyframe.sources.tables import read_table

__all__ = ["read_table"]
