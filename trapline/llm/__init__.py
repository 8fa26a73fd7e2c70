"""Operators that turn crawled documents into training text.

Each module holds one operator with its own general interface, and the job of
``(spark, root)`` that applies it to the ``documents`` (or ``pages``) table of a
data folder. Nothing outside this package imports it.
"""
