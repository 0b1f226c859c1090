"""Streaming jobs that update tables incrementally as actions arrive.

Client clocks are unreliable: actions arrive days late, and a few have timestamps in 2037. Those
would advance a watermark and cause all other events to be dropped, so these jobs don't use one.
Each micro-batch appends only its own partial results to a job's tables, and reads any history it
needs from Spark's keyed state or from the few relevant day partitions or batches. The cost per
batch doesn't grow with history.

Each module provides a job class that can be started on any stream, and a function that replays a
source table through it and returns the final result.
"""
