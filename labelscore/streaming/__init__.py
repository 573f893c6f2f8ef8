"""Structured Streaming jobs over model replies as they arrive.

Each job reads replies with a declared schema, drops replayed rows by
``reply_id`` with streaming state, and writes through an exactly-once sink:
the file sink's commit log, or ``foreachBatch`` writes keyed by batch id that
overwrite themselves when Spark replays a batch after a failure.
"""
