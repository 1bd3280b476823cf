"""Structured Streaming jobs over arriving ad-log rows.

Every job reads a streaming DataFrame of delivered ad-log rows (for example
``spark.readStream.schema(DELIVERED_SCHEMA).parquet(landing_dir)``), keeps
its progress in a checkpoint folder, and publishes through ``foreachBatch``
into the versioned table store.  Sinks are idempotent per micro-batch
(upserts by key, or appends recorded with their batch id), so a restarted
stream replays at most its last batch and neither loses nor double-counts
rows.
"""
