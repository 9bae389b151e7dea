"""Audit reports on ingested data: table sizes, keys, files and rescued values."""
