"""Structured Streaming jobs.

Each function takes a streaming DataFrame (see ``sources.files.stream_files``),
a sink path and a checkpoint path, and returns the started query.

Exactly-once results come from three patterns:
* the Parquet file sink (prices), which commits files per batch in its log;
* idempotent per-batch writes in ``foreachBatch`` (frames -> transfers and
  quarantine): a replayed batch overwrites its own ``batch_id`` folder;
* keyed upserts of update-mode aggregates (hourly volume, reject counts,
  dedupe), where replaying a batch writes the same values again.

Aggregation state has no watermark (late rows must still count), so it grows
with the number of groups; sessions from ``session.build_session`` keep it in
the RocksDB state store.
"""
