"""Storage layer: published warehouse tables and shared scratch space."""
