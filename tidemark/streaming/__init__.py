"""Structured Streaming jobs. Each processes all available data, stops, and resumes from its checkpoint on the next run.

Backfills may be a year old, so late rows are never dropped by default. Upsert jobs append each micro-batch to a
table's journal and use merge logic that is idempotent and order-independent.
"""
