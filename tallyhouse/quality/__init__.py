"""Data quality checks on the feeds and warehouse tables: invalid records, pending records and drift."""
