"""State tables updated one numbered batch at a time, for both batch and streaming jobs.

A batch's output depends only on its input and the previous state, and each table skips batches it
has already committed. Applying a batch is therefore idempotent and safe to retry after any failure.
"""
