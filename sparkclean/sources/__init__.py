"""Table readers with declared schemas, defect injectors and batch ingest."""

from sparkclean.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
