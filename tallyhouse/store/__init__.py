"""Append-only storage for Parquet tables and workflow state. Stored files are never overwritten or deleted."""
