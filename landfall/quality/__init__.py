"""Data quality: post-load checks, plausibility tests and source profiling."""
