"""Readers for the catalogue export, the ignore log and legacy ignore files."""

from shelfcheck.sources.catalog import (
    Catalog,
    IgnoreSources,
    load_catalog,
    load_ignore_sources,
    load_submissions,
    read_table,
)

__all__ = [
    "Catalog",
    "IgnoreSources",
    "load_catalog",
    "load_ignore_sources",
    "load_submissions",
    "read_table",
]
