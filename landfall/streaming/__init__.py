"""Structured Streaming jobs. Each job processes the new files in an inbox, updates its output and exits."""
