"""Structured Streaming jobs that keep reports and summaries current.

Change feeds and notes are read as file streams.  Aggregates with exact
rules (latest change, first note, hourly counts) use Spark's stateful
streaming aggregation in update mode; report refreshes recompute only the
orders a micro-batch names.  Every batch writes a new version of its
result table under its batch id, so a replayed batch rewrites the same
version and a restart from the checkpoint resumes where it stopped.
"""
