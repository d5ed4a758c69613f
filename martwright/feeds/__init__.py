"""Ingest, clean and merge many files whose schemas are not known in advance."""
