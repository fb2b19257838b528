"""Incremental maintenance of warehouse tables from landing feeds (Structured Streaming).

Every query reads the shop feeds as file streams and handles each micro-batch
in ``foreachBatch``. Tables are hash-bucketed on their business key; a batch
rewrites only the buckets (or months) it touches, by dynamic partition
overwrite. Recomputed results are written to a staging folder first, or
derived from an append-only landing log, so a batch replayed after a stop
writes exactly what the first attempt would have: no loss and no double
merge.
"""
