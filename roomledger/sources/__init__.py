"""Readers for the marketplace's source files, with declared schemas."""

from roomledger.sources.tables import (
    SOURCE_SCHEMAS,
    listing_rows,
    read_source,
)

__all__ = ["SOURCE_SCHEMAS", "listing_rows", "read_source"]
