"""Structured Streaming jobs that process the logs incrementally.

None of them sets a watermark, so late rows are always processed and duplicates are detected however
late they arrive. Their state therefore grows with the number of IDs seen, and should be kept in the
RocksDB state store, which `shelfwright.session.get_session` selects.
"""
