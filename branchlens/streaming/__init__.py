"""Structured Streaming jobs: restartable ingest and continuously updated indicators.

Every stream checkpoints to a folder the caller names, so a stop and restart
resumes after the last committed micro-batch.  Aggregates are published with
``foreachBatch`` into one partition per micro-batch, overwritten on replay, so a
replayed batch changes nothing; readers take the newest row per key."""
