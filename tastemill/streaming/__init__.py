"""Structured Streaming jobs.

Every ``start_*`` function takes a streaming DataFrame and a ``Store`` and returns the running query. No job sets
a watermark: ratings can arrive days late or have far-future timestamps, and none may be dropped. Each module ends
with convenience queries that replay the recorded streams in a data directory and return the final table.
"""
