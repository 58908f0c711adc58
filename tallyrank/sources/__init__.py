"""Declared schemas, table and file readers, and the incremental machine ingest."""
