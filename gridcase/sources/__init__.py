"""Readers of the raw inputs (Parquet tables, CSV sheets, XML exports) and file writers."""

from gridcase.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
