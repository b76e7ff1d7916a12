"""Reading the raw tables with their declared schemas, and publishing results by name."""

from bizmarts.sources.schemas import TABLE_SCHEMAS, RAW_TABLES
from bizmarts.sources.tables import (
    SchemaMismatchError,
    check_columns,
    load_table,
    load_tables,
    require_columns,
)

__all__ = [
    "TABLE_SCHEMAS",
    "RAW_TABLES",
    "SchemaMismatchError",
    "check_columns",
    "load_table",
    "load_tables",
    "require_columns",
]
