"""Readers and writers for CSV uploads, Parquet layers and tables that support upserts."""
