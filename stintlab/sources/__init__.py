"""Readers and writers: Parquet tables, raw logger exports, CSV and JSON exports, the table store."""
