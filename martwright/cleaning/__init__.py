"""Cleaning steps, recipes that chain them, and each department's cleaned tables."""
