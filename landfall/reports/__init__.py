"""Analytical reports on the warehouse data.

Each report provides a DataFrame transformation, which accepts either cleaned arrivals or the stored fact table,
and a job that runs it on a source directory. Arrivals are pre-aggregated by code and day before joins and
windows, so a port or country with a third of the traffic does not cause data skew.
"""
