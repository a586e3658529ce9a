"""Parallel writes and index-free byte-range reads for WARC files (ISO 28500)."""
