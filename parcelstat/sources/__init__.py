"""Readers and writers: declared-schema table binding, CSV export and import."""

from parcelstat.sources.tables import (
    MissingTablesError,
    SchemaMismatchError,
    bind_schema,
    load_tables,
    read_table,
    stream_table,
)

__all__ = [
    "MissingTablesError",
    "SchemaMismatchError",
    "bind_schema",
    "load_tables",
    "read_table",
    "stream_table",
]
