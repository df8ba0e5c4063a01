"""Structured Streaming jobs: ingest, dedup, hourly counts, quality monitoring and upserts.

Every job reads files as a stream with a declared schema, keeps its progress
and state in a checkpoint folder, and can be stopped and restarted at any
point: appended outputs use the file sink (exactly once through its commit
log); updated outputs go through ``foreachBatch`` into a change log keyed by
batch id, whose newest row per key is the current value (a replayed batch
rewrites identical rows, so reading stays exact).
"""
