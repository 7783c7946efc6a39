"""Streaming: result tables, sinks and query runners."""
