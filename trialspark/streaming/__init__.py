"""Continuous versions of the loads and live counts, on Structured Streaming."""
