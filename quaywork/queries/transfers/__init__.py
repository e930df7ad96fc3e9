"""Queries that copy, migrate and export data."""
