"""Data sources: staged tables, landing files and relational databases."""
