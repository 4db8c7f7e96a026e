"""Declared schemas and readers for the landed inputs, as tables or streams."""

from tallyflow.sources.tables import (
    DELIVERY_SCHEMA,
    ENVELOPE_SCHEMA,
    LINE_FEED_SCHEMA,
    STATIC_FILE_SCHEMA,
    WORD_STATE_SCHEMA,
    read_deliveries,
    read_envelopes,
    read_line_feed,
    read_static_files,
    read_table,
    read_text_lines,
    read_word_state,
    table_path,
)
from tallyflow.sources.streams import socket_lines, stream_table

__all__ = [
    "DELIVERY_SCHEMA",
    "ENVELOPE_SCHEMA",
    "LINE_FEED_SCHEMA",
    "STATIC_FILE_SCHEMA",
    "WORD_STATE_SCHEMA",
    "read_deliveries",
    "read_envelopes",
    "read_line_feed",
    "read_static_files",
    "read_table",
    "read_text_lines",
    "read_word_state",
    "socket_lines",
    "stream_table",
    "table_path",
]
