"""Idempotent table writers.

Every write names the batch (``ingest_id``) it belongs to and overwrites only
that batch's partitions, so a retried or replayed batch replaces its own rows
and never touches another's.
"""
