"""Streaming checks and aggregations that update stored tables as files arrive.

No stream uses a watermark: each row counts exactly once, even if it is late or redelivered. This
requires state for every row seen, which is kept in stored tables, mostly as a few bits per ID.
"""
