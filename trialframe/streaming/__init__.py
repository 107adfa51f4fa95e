"""Incremental ingest of inputs that arrive over a season."""
