"""Structured Streaming versions of the jobs.

Each job is a class that owns its output tables. Its ``writer`` method takes any streaming
DataFrame and returns an unstarted query, so the caller chooses the source, checkpoint and trigger.
All writes are keyed by batch, so retrying a micro-batch after a failure is idempotent.
"""
