"""Queries that replay the input tables through the streaming jobs in micro-batches."""
