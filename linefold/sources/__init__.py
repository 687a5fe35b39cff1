"""Readers: text lines, JSON lines, Parquet by path, glob or view, literals."""
