"""Reading the site-search exports: schema-checked scans and typed loads."""

from sift.sources.csv import read_export_csv
from sift.sources.tables import SchemaMismatch, check_schema, read_export
from sift.sources.loaders import (
    load_click_events,
    load_search_events,
    load_search_keywords,
    split_valid,
)

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "read_export",
    "read_export_csv",
    "load_click_events",
    "load_search_events",
    "load_search_keywords",
    "split_valid",
]
