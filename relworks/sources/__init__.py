"""Reading declared tables and writing snapshots, archives and views."""

from relworks.sources.tables import read_table, read_tables, scan_table, table_path
from relworks.sources.rows import load_rows
from relworks.sources.sinks import append_archive, register_view, write_snapshot

__all__ = ["load_rows", "read_table", "read_tables", "scan_table", "table_path", "append_archive",
           "register_view", "write_snapshot"]
