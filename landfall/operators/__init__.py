"""Generic DataFrame operations not built into Spark, independent of the arrivals schema."""
