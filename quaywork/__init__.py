"""Daily ingestion, transfer and validation of customer and transaction data on Apache Spark."""

__version__ = "0.1.0"
