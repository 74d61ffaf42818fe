"""Structured Streaming versions of the order jobs.

Sinks are exactly-once across restarts: either Spark's file sink (which
commits through its own metadata log) or ``foreachBatch`` writing each
micro-batch to its own ``batch_id=<n>`` folder with overwrite, so a batch
replayed after a stop replaces its earlier partial output instead of adding
to it.  Offsets and operator state live in the caller's checkpoint folder.
"""
