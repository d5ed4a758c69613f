"""Incremental loads and change tracking: upserts, history tables and as-of joins."""
