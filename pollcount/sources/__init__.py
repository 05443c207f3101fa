"""Table schemas, readers and sinks."""

from pollcount.sources.sinks import fresh_dir, read_version, save_new_table, save_version, shared_root, write_new_files
from pollcount.sources.tables import ElectionTables, read_stream, read_table

__all__ = ["ElectionTables", "read_table", "read_stream", "shared_root", "fresh_dir", "read_version", "save_version",
           "save_new_table", "write_new_files"]
