"""Basic operations used by the jobs: scans, writes, text tables and counts."""
