"""Declared schemas and readers for the four input tables."""

from postpulse.sources.schemas import (
    ACCOUNT_STATS_SCHEMA,
    ACCOUNTS_SCHEMA,
    POST_STATS_SCHEMA,
    POST_TYPES_SCHEMA,
    POSTS_SCHEMA,
    READINGS_SCHEMA,
)
from postpulse.sources.tables import Tables, load_tables, read_table, register_views, table_path

__all__ = [
    "ACCOUNT_STATS_SCHEMA",
    "ACCOUNTS_SCHEMA",
    "POST_STATS_SCHEMA",
    "POST_TYPES_SCHEMA",
    "POSTS_SCHEMA",
    "READINGS_SCHEMA",
    "Tables",
    "load_tables",
    "read_table",
    "register_views",
    "table_path",
]
