"""DataFrame-to-DataFrame building blocks.

Each operator takes a DataFrame (plus column names and parameters) and
returns a new DataFrame, so they chain with ``df.transform``. None of them
collects data to the driver or runs Python per row.
"""
