"""Structured Streaming versions of the loads and models.

Each job takes a streaming DataFrame and its target table and returns a writer. The caller sets a
checkpoint location and a trigger, or passes it to :func:`docklens.streaming.runner.run_available_now`.

Spark's state store holds only a few values per station or open hour. Large or unbounded state is
stored in tables instead, which avoids the need for a watermark that would drop late rows.
"""
