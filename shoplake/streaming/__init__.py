"""Structured Streaming jobs. Each returns an unstarted writer: start it, or pass it to `bounded_stream_run`.

A job's `grain` or `blocks` argument sets its table's partitioning, and can't change once the table exists.
A micro-batch rewrites every partition it affects, so partitions shouldn't be much larger than a micro-batch.
"""
