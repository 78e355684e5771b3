"""Readers: Parquet tables, landed text files and message-topic records."""
