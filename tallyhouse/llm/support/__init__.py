"""Shared utilities for the corpus operators: array operations, batching, scratch tables and labelled samples."""
