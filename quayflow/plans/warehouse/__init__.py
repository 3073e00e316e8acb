"""Warehouse integration: Parquet stages, typed loads and staged file validation."""
