"""Readers and writers for the raw JSON folder, Parquet datasets and updatable tables."""
