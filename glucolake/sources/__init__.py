"""Data sources: batch and streaming readers for Parquet tables, and readers for folders of export files."""
