"""Structured Streaming jobs over arriving text and key/value lines.

Every job reads a streaming DataFrame (typically a file source over a
landing folder), keeps its progress (and any aggregation state) in a
checkpoint location on shared storage, and resumes from there after a
stop: no input row is lost or counted twice.
"""
