"""Batch jobs. Paths, table names and run times are arguments; no job reads the system clock."""
