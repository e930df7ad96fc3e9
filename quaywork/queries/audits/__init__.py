"""Reconciliations, audits, profiles and estimates."""
