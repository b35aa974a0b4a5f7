"""Readers and writers: text files, Parquet tables and catalog tables."""
