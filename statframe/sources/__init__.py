"""Readers with declared schemas."""

from statframe.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
