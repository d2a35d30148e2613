"""Readers and writers: line feeds, lookup documents, upload notifications, sinks."""

from lotline.sources.tables import (
    BONUS_SCHEMA,
    LISTING_LINES_SCHEMA,
    UPLOAD_EVENTS_SCHEMA,
    read_bonus_prices,
    read_csv_inferred,
    read_listing_lines,
    read_table,
    read_text_lines,
    read_upload_events,
    table_path,
)

__all__ = [
    "BONUS_SCHEMA",
    "LISTING_LINES_SCHEMA",
    "UPLOAD_EVENTS_SCHEMA",
    "read_bonus_prices",
    "read_csv_inferred",
    "read_listing_lines",
    "read_table",
    "read_text_lines",
    "read_upload_events",
    "table_path",
]
