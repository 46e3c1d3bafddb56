"""Landfall builds, validates and reports on a data warehouse of visitor arrivals with Apache Spark."""

__version__ = "0.1.0"
