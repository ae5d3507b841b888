"""Idempotent writers for tables, window folders and named files."""
