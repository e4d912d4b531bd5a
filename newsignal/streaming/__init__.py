"""Structured Streaming jobs over the article feed.

Sinks are written per micro-batch into folders named by the batch id.  A
batch replayed after a failure (same id, same input) overwrites its own
folder, so with the query checkpoint every batch takes effect exactly once.
"""
