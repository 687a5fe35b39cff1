"""Writers: plain text lines, key/tab/value lines, sorted and sharded output.

Every writer takes a ``mode``: ``errorifexists`` (the default) fails when
the destination exists, ``overwrite`` replaces it.
"""
