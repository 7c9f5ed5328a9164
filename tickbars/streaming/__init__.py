"""Structured Streaming jobs that keep bar tables current as ticks arrive."""
