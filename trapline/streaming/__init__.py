"""Structured Streaming jobs over the live attempt feed.

Every stream reads landed feed files with the explicit feed schema, keeps its
state and progress in a checkpoint folder (so it resumes after a stop), and
writes through an exactly-once sink: the file sink, or ``foreachBatch``
writing one folder per batch id so a replayed batch overwrites itself.
"""
