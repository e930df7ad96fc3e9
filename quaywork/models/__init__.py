"""Statistical models for load validation limits, missing value imputation and record linkage."""
