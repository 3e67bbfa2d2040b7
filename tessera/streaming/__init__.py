"""Structured Streaming forms of the batch loads: each ends in the same table as its batch job.

Every stream keeps its progress in a checkpoint folder, runs with
``trigger(availableNow=True)`` so a scheduler can start it like a batch job,
and writes through idempotent ``foreachBatch`` steps, so a replayed
micro-batch changes nothing.
"""
