"""Incremental processing of uploaded play files with Structured Streaming.

The stream carries the paths of new files only; each micro-batch reads its files
with Spark's CSV scan, aligned by each file's own header, so reordered or extended
headers never shift values and large files are split over tasks. Sinks run in
``foreachBatch`` and are idempotent per batch id, so a batch replayed after a
failure leaves the same state. Consumed files are archived only after the run that
read them has committed.
"""
