"""Schema-agnostic DataFrame operations with no dependency on the catalogue's tables."""
