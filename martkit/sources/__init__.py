"""Sources and sinks: raw and warehouse tables, CSV files, zone copies and typed staging."""

from martkit.sources.tables import read_raw, read_table, read_warehouse

__all__ = ["read_raw", "read_table", "read_warehouse"]
