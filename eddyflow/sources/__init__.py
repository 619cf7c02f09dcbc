"""Readers: files, catalog tables, databases, message buses and test tables."""
