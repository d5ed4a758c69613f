"""Data quality reports. Findings never fail a run."""
