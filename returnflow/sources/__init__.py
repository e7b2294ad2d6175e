"""Source schemas, scans and sinks."""

from returnflow.sources.tables import (
    CLAIM_COLUMNS,
    SOURCE_COLUMNS,
    read_csv_source,
    read_source,
    read_table,
    source_schema,
    table_path,
    write_table,
)

__all__ = [
    "CLAIM_COLUMNS",
    "SOURCE_COLUMNS",
    "read_csv_source",
    "read_source",
    "read_table",
    "source_schema",
    "table_path",
    "write_table",
]
