"""Structured Streaming twins of the batch views, and streaming ingest.

Live views are stateful streaming aggregations in update mode.  Each
micro-batch's changed rows are written to their own ``batch_id=N`` folder
with overwrite, so a replayed batch replaces its own output and never
appends twice.  The current view takes, per key, the newest emitted sample
(latest balances and closes) or the newest emitted count (daily volume).
"""
