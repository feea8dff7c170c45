"""Structured Streaming jobs: slot state, floor counts, daily totals, booking admission."""
