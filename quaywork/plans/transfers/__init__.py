"""Jobs that transfer files and tables between storage systems."""
