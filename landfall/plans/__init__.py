"""Batch jobs that load, refresh and export the warehouse."""
