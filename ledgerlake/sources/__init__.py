"""Readers: tables with declared schemas, recorded fetches, pages and streams."""
