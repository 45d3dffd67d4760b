"""Structured Streaming maintenance of marts and live aggregates."""
