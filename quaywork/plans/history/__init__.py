"""Jobs that load, read and maintain the transaction history, partitioned by ``load_dt``."""
