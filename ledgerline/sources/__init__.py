"""Sources and sinks: declared-schema reads and the on-disk store."""

from ledgerline.sources.tables import empty, read_raw, read_table, scan, table_path

__all__ = ["empty", "read_raw", "read_table", "scan", "table_path"]
