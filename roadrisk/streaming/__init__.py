"""Structured Streaming jobs: first-seen report dedup, live weather enrichment, feed page
ingestion and incremental segment-window counts.

Each job is a ``foreachBatch`` sink whose writes are keyed by batch id and
overwrite that batch's folder, so a batch replayed after a failure leaves the
output unchanged; the query checkpoint keeps the source progress.
"""
