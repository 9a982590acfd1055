"""Repair jobs for stored tables. Each repair is idempotent and is applied in a single commit."""
