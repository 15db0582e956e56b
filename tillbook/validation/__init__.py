"""Ordered data quality rules that fix, reject or flag rows, with row count reconciliation."""
