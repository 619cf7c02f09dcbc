"""Relational building blocks: joins, time windows, global ranking."""
