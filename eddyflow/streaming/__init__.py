"""Streaming helpers: running a query to completion and extra sinks."""
