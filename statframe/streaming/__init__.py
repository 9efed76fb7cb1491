"""Incremental jobs on Structured Streaming.

Sources are file streams over a folder of tables; every sink is either Spark's
exactly-once file sink or a ``foreachBatch`` writer that overwrites one folder per
micro-batch id, so a batch replayed after a failure replaces its own output instead of
adding to it. Checkpoints live below the shared work folder.
"""
