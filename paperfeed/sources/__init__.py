"""Readers for the raw logs and helpers for stored tables."""

from paperfeed.sources.logs import (
    KNOWN_LOGS,
    load_log,
    read_abstract_sentences,
    read_archive_fields,
    read_catalog,
    read_implicit,
    read_lookup_categories,
    read_lookup_ids,
    read_ratings,
    table_path,
)
from paperfeed.sources.stores import load_with_fallback, write_table

__all__ = [
    "KNOWN_LOGS",
    "load_log",
    "load_with_fallback",
    "read_abstract_sentences",
    "read_archive_fields",
    "read_catalog",
    "read_implicit",
    "read_lookup_categories",
    "read_lookup_ids",
    "read_ratings",
    "table_path",
    "write_table",
]
