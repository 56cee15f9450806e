"""Structured Streaming versions of the report, the daily totals, the late-row
monitor and the ledger deduplication."""
