"""Structured Streaming ingest of the transfer message topic."""
