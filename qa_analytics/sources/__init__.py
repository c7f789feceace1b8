"""Readers: typed Parquet tables, raw XML dump lines, native XML files, listings."""
