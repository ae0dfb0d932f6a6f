"""Structured Streaming jobs that incrementally update stored tables.

Arbitrarily late data must be processed, so a watermark could never evict state. The jobs therefore
keep their state in the stored tables, where it uses storage rather than executor memory.
"""
