"""Structured Streaming versions of the batch jobs.

Every stream reads landed files, keeps its progress in a checkpoint folder and writes
each micro-batch to a folder named by the batch id, so a batch replayed after a
restart replaces its own output instead of adding to it. Results are read through
latest-wins views that equal the batch jobs once all input has arrived.
"""
