"""Incrementally updated tables, shared by batch and streaming jobs.

Every ``merge`` is idempotent and safe to retry after an interruption. The final table is the same
regardless of how the input is batched, ordered or replayed.
"""
