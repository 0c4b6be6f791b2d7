"""Long-running Structured Streaming jobs.

Each ``start_`` function takes a stream, an output directory and a checkpoint directory, and returns
the running query. When restarted with the same directories, a job resumes from its checkpoint. Spark then
replays the last uncommitted micro-batch, so every write in this package is idempotent.
"""
