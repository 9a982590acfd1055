"""Exact and approximate summary reports on the catalogue."""
