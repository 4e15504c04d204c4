"""Structured Streaming jobs over landing complaint rows.

Each job is a ``foreachBatch`` sink whose outputs and state tables are
partitioned by micro-batch id and written with dynamic partition overwrite.
A batch replayed after a restart (Spark re-runs the last uncommitted batch
from its checkpoint) replaces its own partition instead of adding to it,
and every step reads state only from earlier batches, so results do not
depend on where micro-batches are cut or on restarts.
"""
