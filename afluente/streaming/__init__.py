"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and a folder for its output and checkpoint. ``writer()``
returns a ``DataStreamWriter`` for the caller to set a trigger on and start. Micro-batch writes
are idempotent, so a job can be stopped and restarted at any point.
"""
