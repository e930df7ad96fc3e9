"""Data quality audits for files, loads and replicated data."""
