"""Readers for Parquet tables, folders of CSV files and message topics. Schemas are fixed, never inferred."""
