"""Readers: named tables, delimited and JSON files, text, file listings, JDBC."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
