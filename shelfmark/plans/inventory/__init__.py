"""Object store inventory and reconciliation against the catalogue."""
