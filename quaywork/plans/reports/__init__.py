"""Datasets derived from the transaction history for downstream consumers."""
