"""Storing tables: full rebuilds, day-partition replacement, merges by key,
retention and append-only audit logs, all on plain Parquet folders."""

from sift.sinks.tables import (
    append_rows,
    ensure_table,
    expire_days,
    merge_days_by_key,
    overwrite_table,
    publish_view,
    read_table,
    replace_days,
    stage,
    stored_days,
    table_exists,
)
from sift.sinks.versions import VersionedTables
from sift.sinks.workspace import new_location, storage_root

__all__ = [
    "VersionedTables",
    "append_rows",
    "ensure_table",
    "expire_days",
    "merge_days_by_key",
    "new_location",
    "overwrite_table",
    "publish_view",
    "read_table",
    "replace_days",
    "stage",
    "storage_root",
    "stored_days",
    "table_exists",
]
