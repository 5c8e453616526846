"""Structured Streaming jobs: the run log, failure alerts, daily revenue and keyed fact upserts.

Every job reads a landing folder as a file stream with a declared schema and keeps
its progress in a checkpoint folder, so a restart resumes where it stopped. Sinks
are exactly-once: either Spark's file sink (its commit log lists the files of each
batch) or ``foreachBatch`` writes that are keyed by batch or by row key, so a batch
replayed after a failure rewrites the same result instead of adding to it.
"""
