"""linefold: batch and streaming analytics for text lines and keyed data on Spark.

The library reads text, JSON and Parquet, tokenizes and counts words, parses
key/value lines, aggregates, deduplicates and sorts by simple or composite
keys, writes sorted and sharded text output, resizes, compacts and profiles
datasets, and caches or checkpoints shared results. Every operator is built
from native DataFrame and SQL expressions so that Catalyst plans the work
and Spark distributes it.

Layout:

- ``functions``: Column expressions (tokenizers, pair parsing, JSON fields).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``sources`` / ``sinks``: readers and writers.
- ``plans``: complete jobs over named tables, each returning a DataFrame.
- ``streaming``: Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"
