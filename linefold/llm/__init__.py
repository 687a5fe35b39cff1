"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface and the job
that applies it to a whole table. Nothing else in the library depends on
this subpackage.
"""
