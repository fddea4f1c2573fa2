"""Sources and sinks: stored tables, code workbooks, the catalog API and page fetching."""

from stocklens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
