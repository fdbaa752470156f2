"""Structured Streaming jobs.

Each ``*_writers`` function takes a streaming DataFrame and returns its sinks, ready to be started
with any trigger. The ``stream_*`` jobs run them over all available data in an input table. No job sets
a watermark, since late data must never be dropped. All jobs checkpoint to their output
directory and write idempotently, so a restart neither loses nor duplicates data.
"""
