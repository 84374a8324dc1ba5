"""Streaming jobs that keep a table up to date as delivery files arrive.

None of them sets a watermark. Readings can arrive weeks late and device clocks can be years off, so any watermark
would drop valid rows. State is stored on disk in RocksDB instead of being bounded by time.
"""
