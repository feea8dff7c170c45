"""Declared schemas, typed scans, intake and sinks."""
