"""Structured Streaming jobs over topics, landing folders and tables.

Every job writes through a checkpoint, so a restart resumes from committed
offsets. Micro-batch outputs are written into a ``batch_id`` partition with
dynamic overwrite, so a batch replayed after a failure replaces its own
earlier output instead of adding to it.
"""
