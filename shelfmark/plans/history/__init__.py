"""Retention and lineage jobs for the version logs."""
