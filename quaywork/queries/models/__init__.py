"""Queries that fit models to the input tables."""
