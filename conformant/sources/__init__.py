"""Readers for raw feeds and fixed catalogs, and table sinks."""
