"""Declared input schemas, scans of raw feeds and stored tables, and sinks."""
