"""Catalog tables: columnar tables, delimited text tables and atomically swapped tables."""
