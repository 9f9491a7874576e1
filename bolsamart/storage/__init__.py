"""Parquet storage for jobs: plain directories, and tables that commit loads atomically."""
