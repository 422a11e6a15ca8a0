"""Raw sources: declared schemas, schema-checked readers and stream readers."""

from storepulse.sources.catalog import (
    SCHEMAS,
    SOURCE_NAMES,
    SourceSchemaError,
    Sources,
    checked_columns,
    load_sources,
    read_source,
    source_path,
    source_row_counts,
)

__all__ = [
    "SCHEMAS", "SOURCE_NAMES", "SourceSchemaError", "Sources", "checked_columns", "load_sources",
    "read_source", "source_path", "source_row_counts",
]
