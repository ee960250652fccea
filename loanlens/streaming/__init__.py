"""Structured Streaming versions of the incremental jobs.

Sinks are ``foreachBatch`` functions that write each micro-batch's output to
its own ``batch_id=<n>`` folder in overwrite mode.  A batch replayed after a
failure (its offsets were logged but not committed) rewrites exactly the
same folder, so the results are exactly-once without a transactional table
format.  Progress lives in the query's checkpoint folder, which must be on
shared storage.
"""
