"""Streaming jobs that update tables incrementally as log events arrive.

Records can arrive days or weeks late, so no job sets a watermark or drops late data. Every sink is
idempotent under micro-batch replay, so a job can resume from its checkpoint after any interruption
with exactly-once results.
"""
