"""Structured Streaming versions of the jobs.

Each job is started by a ``start_*`` function that takes a streaming
DataFrame in the topic schema (from Kafka or from files), output locations
and a checkpoint location, and returns the running ``StreamingQuery``.
Writes inside ``foreachBatch`` overwrite the partition of their batch id,
so a batch replayed after a restart replaces its own output instead of
adding to it.
"""
