"""Readers for Parquet tables, text files, document collections and the message topic."""
