"""Table schemas, readers and writers."""

from bizlens.sources.tables import SCHEMAS, read_table, table_path, write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table"]
