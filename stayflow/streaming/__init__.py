"""Incremental jobs built on Structured Streaming.

Each call processes all available data and returns. Calling it again with the same targets resumes from the
checkpoint. Writes are idempotent: a batch replayed after a crash replaces its earlier output, so no rows are lost
or duplicated.
"""
