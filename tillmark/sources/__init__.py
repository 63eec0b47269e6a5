"""Readers and writers for Parquet tables, ledger workbooks, CSV exports and persisted tables."""
