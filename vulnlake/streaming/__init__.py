"""Structured Streaming versions of the traffic, latest-score and rescoring jobs."""
