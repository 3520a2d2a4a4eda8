"""Structured Streaming versions of the running aggregates and ingests.

Each job reads an append-only table (or a folder of arriving files) as a
stream, keeps its progress and state in a checkpoint folder, and writes its
result after every micro-batch. Running results go to a keyed change table:
each micro-batch writes the rows it changed into its own ``batch_id=N``
partition, replacing that partition if the batch is replayed after a failure,
and the current table is the newest row per key.
"""
