"""Sources and sinks: raw marketplace tables in, Parquet warehouse out."""

from starmart.sources.raw import (
    MissingColumnsError,
    MissingSourcesError,
    Sources,
    bind_columns,
    load_sources,
    read_sources,
)
from starmart.sources.store import (
    StoredWarehouse,
    WarehouseNotFoundError,
    current_refresh,
    load_table,
    write_warehouse,
)

__all__ = [
    "MissingColumnsError",
    "MissingSourcesError",
    "Sources",
    "StoredWarehouse",
    "WarehouseNotFoundError",
    "bind_columns",
    "current_refresh",
    "load_sources",
    "load_table",
    "read_sources",
    "write_warehouse",
]
