"""Streaming jobs that process a table incrementally as its files arrive.

Each call processes all available data and then stops. Checkpoints and results are stored in the warehouse, so the next
call on the same warehouse resumes from there, even after a crash, without losing or duplicating rows.
Only :func:`snapdock.streaming.source.follow_source` runs continuously.
"""
