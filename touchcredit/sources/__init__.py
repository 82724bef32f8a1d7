"""Readers and writers for input files, the table store, SQLite, response archives and CSV."""
