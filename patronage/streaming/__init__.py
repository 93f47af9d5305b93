"""Structured Streaming jobs that keep per-customer tables current."""
