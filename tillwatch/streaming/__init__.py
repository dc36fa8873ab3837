"""Streaming versions of the jobs. Each takes a streaming DataFrame and returns the running query.

Source offsets are checkpointed and every sink is idempotent, so restarting a job neither
loses nor duplicates rows.
"""
