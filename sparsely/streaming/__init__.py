"""Streaming products and validation over landing folders and appended entry files."""

from sparsely.streaming.landing import StreamStore, start_entry_stream, start_landing_stream

__all__ = ["StreamStore", "start_entry_stream", "start_landing_stream"]
