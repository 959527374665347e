"""Readers and writers: Parquet tables, decklist CSV exports, spreadsheet
tabs and per-player text files."""
