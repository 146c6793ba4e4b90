"""Readers for source files, staging feeds and Parquet tables."""
