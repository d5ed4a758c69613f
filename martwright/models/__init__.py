"""Forecasting and machine learning models."""

MODEL_SCHEMA = "models"

# Default train/test split date: models are trained on earlier data and evaluated on the rest.
DEFAULT_CUTOFF = "2024-01-01"
