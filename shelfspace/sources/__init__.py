"""Input tables, readers and writers."""

from shelfspace.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
