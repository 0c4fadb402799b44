"""Sources and sinks: declared-schema readers, appends, snapshots, keyed messages."""

from retailpulse.sources.tables import (read_table, read_path, table_path, symbol_universe,
                                        comment_stream, table_stream, saved_pages)

__all__ = [
    "read_table", "read_path", "table_path", "symbol_universe", "comment_stream",
    "table_stream", "saved_pages",
    
]
