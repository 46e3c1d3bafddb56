"""Transformations from raw data to warehouse tables and analyst extracts. This package does not write data."""
