"""Sources and sinks: declared-schema table scans and corpus splits."""

from textscore.sources.tables import (
    SCHEMAS,
    corpus_split_scan,
    read_table,
    table_path,
    table_scan,
)

__all__ = ["SCHEMAS", "corpus_split_scan", "read_table", "table_path", "table_scan"]
