"""Warehouse table specs and storage backends."""
