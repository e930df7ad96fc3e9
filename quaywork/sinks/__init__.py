"""Writers for CSV, JSON Lines, Parquet and raw text directories."""
