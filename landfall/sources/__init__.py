"""Readers that parse raw source files (Parquet, SAS, delimited text and label documents) into typed rows."""
