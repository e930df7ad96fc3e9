"""Datasets derived from transactions and customers."""
